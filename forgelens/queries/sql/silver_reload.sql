WITH {{bronze_records}},
{{parsed}},
{{silver}},
{{reloaded}}
FROM stored
