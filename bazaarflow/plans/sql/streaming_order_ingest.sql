SELECT * FROM update_lines_passing
