WITH {{bronze_records}},
{{parsed}},
{{silver}},
{{reloaded}},
{{recounted}}
