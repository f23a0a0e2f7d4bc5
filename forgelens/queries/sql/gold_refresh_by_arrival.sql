WITH {{silver}},
stored AS (FROM silver),
{{recounted}}
