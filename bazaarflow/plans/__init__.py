"""The pipeline tables, reports and analyses, as pure functions of DataFrames."""
