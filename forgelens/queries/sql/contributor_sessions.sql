WITH {{silver}},
{{sessions}}
SELECT * FROM sessions
