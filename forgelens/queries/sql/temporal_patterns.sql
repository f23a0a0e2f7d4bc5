WITH {{silver}},
{{cursors}},
{{merged_cells}}
SELECT * FROM merged_cells
