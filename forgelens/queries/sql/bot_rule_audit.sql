WITH verdicts AS (
    SELECT
        automated,
        count(*) AS events,
        unnest(['contains', 'contains_any_case', 'bracket_suffix']) AS rule_name,
        unnest([
            count(*) FILTER (actor_login LIKE '%bot%') > 0,
            count(*) FILTER (translate(actor_login, 'BOT', 'bot') LIKE '%bot%') > 0,
            count(*) FILTER (ends_with(actor_login, '[bot]')) > 0
        ]) AS flagged
    FROM silver_events JOIN actor_labels USING (actor_id)
    GROUP BY actor_id, automated
)
SELECT
    rule_name,
    count(*) FILTER (flagged AND automated) AS true_positives,
    count(*) FILTER (flagged AND NOT automated) AS false_positives,
    count(*) FILTER (NOT flagged AND automated) AS false_negatives,
    count(*) FILTER (NOT flagged AND NOT automated) AS true_negatives,
    coalesce(sum(events) FILTER (flagged <> automated), 0)::BIGINT AS misjudged_events
FROM (VALUES ('contains'), ('contains_any_case'), ('bracket_suffix')) rules(rule_name)
LEFT JOIN verdicts USING (rule_name)
GROUP BY rule_name
