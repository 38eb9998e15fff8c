-- The landed files parsed with the declared schema. Values of a wrong type are not looked for here.
-- uses: object_files
SELECT * EXCLUDE (doc), doc.meta, doc.info, doc.innings,
    coalesce(doc.meta.revision, 0) AS revision,
    coalesce(flatten([o.deliveries FOR o IN flatten([i.overs FOR i IN doc.innings])]), []) AS balls,
    year(list_min([
        try_cast(d AS DATE) FOR d IN doc.info.dates IF regexp_full_match(d, '\d{4}-\d\d-\d\d') AND d >= '0001'
    ]))::INT AS season
FROM (
    SELECT *, from_json(CASE WHEN json_valid(content) THEN content END, '{
        "meta": {"created": "VARCHAR", "data_version": "VARCHAR", "revision": "BIGINT"},
        "info": {
            "balls_per_over": "BIGINT", "city": "VARCHAR", "dates": ["VARCHAR"],
            "event": {"match_number": "BIGINT", "name": "VARCHAR", "stage": "VARCHAR"},
            "gender": "VARCHAR", "match_type": "VARCHAR",
            "officials": {"reserve_umpires": ["VARCHAR"], "umpires": ["VARCHAR"]},
            "outcome": {"by": {"runs": "BIGINT", "wickets": "BIGINT"}, "result": "VARCHAR", "winner": "VARCHAR"},
            "overs": "BIGINT", "player_of_match": ["VARCHAR"],
            "players": "MAP(VARCHAR, VARCHAR[])", "registry": {"people": "MAP(VARCHAR, VARCHAR)"},
            "team_type": "VARCHAR", "teams": ["VARCHAR"],
            "toss": {"decision": "VARCHAR", "winner": "VARCHAR"}, "venue": "VARCHAR"
        },
        "innings": [{
            "team": "VARCHAR", "super_over": "BOOLEAN", "target": {"overs": "BIGINT", "runs": "BIGINT"},
            "powerplays": [{"from": "DOUBLE", "to": "DOUBLE", "type": "VARCHAR"}],
            "overs": [{"over": "BIGINT", "deliveries": [{
                "batter": "VARCHAR", "bowler": "VARCHAR", "non_striker": "VARCHAR",
                "runs": {"batter": "BIGINT", "extras": "BIGINT", "total": "BIGINT"},
                "extras": {
                    "byes": "BIGINT", "legbyes": "BIGINT", "noballs": "BIGINT", "penalty": "BIGINT", "wides": "BIGINT"
                },
                "wickets": [{"kind": "VARCHAR", "player_out": "VARCHAR", "fielders": [{"name": "VARCHAR"}]}],
                "replacements": {"role": [{"in": "VARCHAR", "out": "VARCHAR", "reason": "VARCHAR"}]}
            }]}]
        }]
    }') AS doc
    FROM object_files
)
