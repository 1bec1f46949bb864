"""Reference SQL (DuckDB dialect) for the jobs in `queries`, used to test them.

Each constant computes, from the tables `event_archive`, `removal_criteria` and
`event_layout` registered as views, what the job of the same name returns. The
SQL shares no parsing code with the Spark jobs: it splits lines with
`string_split`, checks JSON with DuckDB's own parser, walks paths with a
recursive query, and takes the last of repeated object keys by position, so
agreement between the two is evidence about both.
"""

from __future__ import annotations

from scrubline.plans import queries as Q

_FILES = ", ".join("'" + f + "'" for f in Q.CRITERIA_FILES)


def _last(obj: str, key: str) -> str:
    """Member `key` of JSON object `obj`, the last one when repeated; else NULL."""
    return (
        f"(CASE WHEN json_type({obj}) = 'OBJECT' THEN json_extract({obj}, '$.*')"
        f"[len(json_keys({obj})) - list_position(list_reverse(json_keys({obj})), {key}) + 1] END)"
    )


_KEY = r"'^iglu:([^/]+)/([^/]+)/([^/]+)/([0-9]+)-([0-9]+)-([0-9]+)$'"
_CRIT = r"'^iglu:([^/]+)/([^/]+)/([^/]+)/([0-9]+|\*)-([0-9]+|\*)-([0-9]+|\*)$'"
_PATH = r"'^\$(\.[\p{L}\p{N}_]+|\[''[^'']*''\]|\[[0-9]+\])*$'"
_STEP = r"'\.[\p{L}\p{N}_]+|\[''[^'']*''\]|\[[0-9]+\]'"


def _key_ok(s: str) -> str:
    parts = " AND ".join(f"TRY_CAST(regexp_extract({s}, {_KEY}, {i}) AS INTEGER) IS NOT NULL" for i in (4, 5, 6))
    return f"coalesce(regexp_matches({s}, {_KEY}) AND {parts}, false)"


def _fits(s: str, c: str) -> str:
    same = " AND ".join(f"regexp_extract({s}, {_KEY}, {i}) = regexp_extract({c}, {_CRIT}, {i})" for i in (1, 2, 3))
    versions = " AND ".join(
        f"(regexp_extract({c}, {_CRIT}, {i}) = '*' OR TRY_CAST(regexp_extract({c}, {_CRIT}, {i}) AS INTEGER)"
        f" = TRY_CAST(regexp_extract({s}, {_KEY}, {i}) AS INTEGER))"
        for i in (4, 5, 6)
    )
    return f"coalesce({_key_ok(s)} AND regexp_matches({c}, {_CRIT}) AND {same} AND {versions}, false)"


def _string(node: str) -> str:
    return f"(CASE WHEN json_type({node}) = 'VARCHAR' THEN json_extract_string({node}, '$') END)"


# Lines, their fields and validity. `occ` numbers line occurrences.
VALIDITY_CTES = rf"""
ev AS (
  SELECT row_number() OVER () AS occ, path, value, string_split(value, chr(9)) AS f FROM event_archive
),
lay AS (SELECT position, field_name, field_type FROM event_layout),
checks AS (
  SELECT ev.occ, lay.position, lay.field_type, ev.f[lay.position + 1] AS t
  FROM ev JOIN lay ON lay.field_type <> 'string'
  WHERE len(ev.f) = (SELECT count(*) FROM event_layout)
),
bad AS (
  SELECT occ, min(position) AS bad_slot FROM checks
  WHERE t <> '' AND NOT coalesce(CASE field_type
      WHEN 'int' THEN regexp_matches(t, '^[+-]?[0-9]+$') AND TRY_CAST(t AS INTEGER) IS NOT NULL
      WHEN 'bigint' THEN regexp_matches(t, '^[+-]?[0-9]+$') AND TRY_CAST(t AS BIGINT) IS NOT NULL
      WHEN 'timestamp' THEN regexp_matches(t, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{3}}$')
           AND try_strptime(t, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
      WHEN 'json' THEN json_valid(t)
      ELSE true END, false)
  GROUP BY occ
),
validity AS (
  SELECT ev.occ, ev.path, ev.value, ev.f, CAST(len(ev.f) AS INTEGER) AS field_count,
         (len(ev.f) = (SELECT count(*) FROM event_layout) AND bad.occ IS NULL) AS is_valid,
         CAST(bad.bad_slot AS INTEGER) AS bad_slot
  FROM ev LEFT JOIN bad USING (occ)
),
folders AS (
  SELECT occ, coalesce(regexp_extract(path, '^(.*)/[^/]*$', 1), '') AS folder FROM ev
)"""

# Envelopes and entities of the JSON slots of valid lines.
ENTITY_CTES = f"""
jdocs AS (
  SELECT v.occ, v.value, lay.field_name, CAST(v.f[lay.position + 1] AS JSON) AS doc
  FROM validity v JOIN lay ON lay.field_type = 'json'
  WHERE v.is_valid AND v.f[lay.position + 1] <> ''
),
envs AS (
  SELECT occ, value, field_name, doc, {_last('doc', "'data'")} AS data FROM jdocs
),
ents AS (
  SELECT occ, value, field_name, 0 AS position, data AS e FROM envs WHERE json_type(data) = 'OBJECT'
  UNION ALL
  SELECT occ, value, field_name, position, e FROM (
    SELECT occ, value, field_name,
           unnest(range(len(json_extract(data, '$[*]')))) AS position,
           unnest(json_extract(data, '$[*]')) AS e
    FROM envs WHERE json_type(data) = 'ARRAY'
  ) WHERE json_type(e) = 'OBJECT'
),
entities AS (
  SELECT occ, value, field_name, CAST(position AS INTEGER) AS position,
         {_string('s')} AS schema, d AS data
  FROM (SELECT *, {_last('e', "'schema'")} AS s, {_last('e', "'data'")} AS d FROM ents)
)"""


def criteria_ctes(files_filter: str, table: str = "removal_criteria") -> str:
    """Validation of criteria lines with the same rules and messages as the Spark job."""
    crit_schema = "iglu:com.acme.privacy/removal_criteria/jsonschema/1-0-0"
    j = "j"
    data = _last(j, "'data'")

    def member(kind: str) -> str:
        return _last(data, f"'{kind}'")

    def key(kind: str, k: str) -> str:
        return _last(member(kind), f"'{k}'")

    def is_str(x: str) -> str:
        return f"coalesce(json_type({x}) = 'VARCHAR', false)"

    def is_obj(x: str) -> str:
        return f"coalesce(json_type({x}) = 'OBJECT', false)"

    keys = {
        "pojo": ["fieldName", "valueForWhichEventWillBeDeleted"],
        "json": ["fieldName", "schemaCriterion", "jsonPath", "valueForWhichEventWillBeDeleted"],
    }
    parsed = "parsed"
    line_obj = f"({parsed} AND {is_obj(j)})"
    schema_ok = f"({is_str(_last(j, chr(39) + 'schema' + chr(39)))} AND {_string(_last(j, chr(39) + 'schema' + chr(39)))} = '{crit_schema}')"
    data_obj = f"({line_obj} AND {is_obj(data)})"
    has = {k: f"({member(k)} IS NOT NULL)" for k in keys}
    one_kind = f"({data_obj} AND ({has['pojo']} <> {has['json']}))"
    errs = [
        f"CASE WHEN NOT {parsed} THEN 'line is not a single complete JSON document' END",
        f"CASE WHEN {parsed} AND NOT {line_obj} THEN 'line is not a JSON object' END",
        f"CASE WHEN {line_obj} AND NOT {schema_ok} THEN 'schema is not {crit_schema}' END",
        f"CASE WHEN {line_obj} AND NOT {is_obj(data)} THEN 'data is not a JSON object' END",
        f"CASE WHEN {data_obj} AND {has['pojo']} AND {has['json']} THEN 'data holds both pojo and json' END",
        f"CASE WHEN {data_obj} AND NOT {has['pojo']} AND NOT {has['json']} THEN 'data holds neither pojo nor json' END",
    ]
    usable = {}
    for kind, ks in keys.items():
        chosen = f"({one_kind} AND {has[kind]})"
        errs.append(f"CASE WHEN {chosen} AND NOT {is_obj(member(kind))} THEN 'data.{kind} is not a JSON object' END")
        usable[kind] = f"({chosen} AND {is_obj(member(kind))})"
        for k in ks:
            errs.append(
                f"CASE WHEN {usable[kind]} AND NOT {is_str(key(kind, k))} "
                f"THEN 'data.{kind}.{k} is missing or not a JSON string' END"
            )
    for kind in keys:
        name = _string(key(kind, "fieldName"))
        given = f"({usable[kind]} AND {is_str(key(kind, 'fieldName'))})"
        known = f"coalesce({name} IN (SELECT field_name FROM event_layout), false)"
        errs.append(f"CASE WHEN {given} AND NOT {known} THEN 'fieldName is not a field of the event layout' END")
        if kind == "json":
            jf = f"coalesce({name} IN (SELECT field_name FROM event_layout WHERE field_type = 'json'), false)"
            errs.append(f"CASE WHEN {given} AND {known} AND NOT {jf} THEN 'fieldName is not a JSON field of the event layout' END")
            cg = f"({usable[kind]} AND {is_str(key(kind, 'schemaCriterion'))})"
            cok = f"coalesce(regexp_matches({_string(key(kind, 'schemaCriterion'))}, {_CRIT}), false)"
            errs.append(f"CASE WHEN {cg} AND NOT {cok} THEN 'schemaCriterion is not a well-formed schema criterion' END")
            pg = f"({usable[kind]} AND {is_str(key(kind, 'jsonPath'))})"
            pok = f"coalesce(regexp_matches({_string(key(kind, 'jsonPath'))}, {_PATH}), false)"
            errs.append(f"CASE WHEN {pg} AND NOT {pok} THEN 'jsonPath is outside the supported path grammar' END")
    err_list = "list_filter([" + ", ".join(errs) + "]::VARCHAR[], lambda x: x IS NOT NULL)"

    def text(kind: str, k: str) -> str:
        return _string(key(kind, k))

    return f"""
craw AS (
  SELECT DISTINCT ON (file, line_no) file, line_no, value FROM {table} {files_filter}
),
cparsed AS (
  SELECT file, line_no, value, regexp_matches(value, '^[ \\t\\n\\x0B\\f\\r]*$') AS blank,
         coalesce(json_valid(value), false) AS parsed,
         CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM craw
),
cerr AS (
  SELECT *, {err_list} AS errors FROM cparsed
),
cchecked AS (
  SELECT file, line_no, value, blank, errors, len(errors) = 0 AS valid,
         CASE WHEN len(errors) = 0 AND {has['pojo']} THEN 'field' WHEN len(errors) = 0 AND {has['json']} THEN 'json' END AS kind,
         CASE WHEN len(errors) = 0 AND {has['pojo']} THEN {text('pojo', 'fieldName')}
              WHEN len(errors) = 0 AND {has['json']} THEN {text('json', 'fieldName')} END AS field_name,
         CASE WHEN len(errors) = 0 AND {has['json']} THEN {text('json', 'schemaCriterion')} END AS schema_criterion,
         CASE WHEN len(errors) = 0 AND {has['json']} THEN {text('json', 'jsonPath')} END AS json_path,
         CASE WHEN len(errors) = 0 AND {has['pojo']} THEN {text('pojo', 'valueForWhichEventWillBeDeleted')}
              WHEN len(errors) = 0 AND {has['json']} THEN {text('json', 'valueForWhichEventWillBeDeleted')} END AS match_value
  FROM cerr
),
decoded AS (
  SELECT file, line_no, kind, field_name, schema_criterion, json_path, match_value
  FROM cchecked WHERE valid AND NOT blank
)"""


def _walk(targets: str) -> str:
    """CTEs `walk` and `walked(tid, text)`: follow each target's steps `st` from `node`.

    Objects take the last member of a repeated name; an index steps into arrays;
    anything else ends the walk with no result.
    """
    by_name = _last("node", "substr(st[i], 2)")
    by_quoted = _last("node", "substr(st[i], 3, len(st[i]) - 4)")
    return f"""
walk AS (
  SELECT tid, node, st, 1 AS i FROM {targets}
  UNION ALL
  SELECT tid,
         CASE WHEN starts_with(st[i], '.') THEN {by_name}
              WHEN starts_with(st[i], '[''') THEN {by_quoted}
              WHEN json_type(node) = 'ARRAY' THEN json_extract(node, '$[' || TRY_CAST(substr(st[i], 2, len(st[i]) - 2) AS BIGINT) || ']')
         END,
         st, i + 1
  FROM walk WHERE i <= len(st) AND node IS NOT NULL
),
walked AS (
  SELECT tid, {_string('node')} AS text FROM walk WHERE i = len(st) + 1
)"""


# Candidate texts per valid line occurrence and criterion, and the hits.
HIT_CTES = f"""
field_cands AS (
  SELECT v.occ, v.value, d.file, d.line_no, v.f[lay.position + 1] AS text, d.match_value
  FROM validity v CROSS JOIN decoded d JOIN lay ON lay.field_name = d.field_name
  WHERE v.is_valid AND d.kind = 'field' AND v.f[lay.position + 1] <> ''
),
json_targets AS (
  SELECT row_number() OVER () AS tid, e.occ, e.value, d.file, d.line_no, d.match_value, e.data AS node,
         regexp_extract_all(d.json_path, {_STEP}) AS st
  FROM entities e JOIN decoded d ON d.kind = 'json' AND d.field_name = e.field_name
  WHERE {_fits('e.schema', 'd.schema_criterion')}
),{_walk('json_targets')},
json_cands AS (
  SELECT t.occ, t.value, t.file, t.line_no, w.text, t.match_value
  FROM walked w JOIN json_targets t USING (tid)
),
cands AS (
  SELECT * FROM field_cands UNION ALL SELECT * FROM json_cands
),
hits AS (
  SELECT DISTINCT occ, value, file, line_no FROM cands WHERE text = match_value
),
flagged AS (
  SELECT v.occ, v.path, v.value, v.is_valid, v.f,
         EXISTS (SELECT 1 FROM hits h WHERE h.occ = v.occ) AS matched
  FROM validity v
)"""


def with_ctes(*parts: str) -> str:
    return "WITH RECURSIVE " + ",".join(parts)


_CLEAN = criteria_ctes(f"WHERE file IN ({_FILES})")
_ALL = criteria_ctes("")
MATCHING_CTES = with_ctes(VALIDITY_CTES, ENTITY_CTES, _CLEAN, HIT_CTES)
MATCHING_ALL_CTES = with_ctes(VALIDITY_CTES, ENTITY_CTES, _ALL, HIT_CTES)

EVENT_SPLIT = with_ctes(VALIDITY_CTES) + "\nSELECT value, f AS fields, field_count FROM validity"
EVENT_VALIDITY = with_ctes(VALIDITY_CTES) + "\nSELECT value, field_count, is_valid, bad_slot FROM validity"

INVALID_LINE_REPORT = with_ctes(VALIDITY_CTES) + """
SELECT coalesce(lay.field_name, 'field_count') AS reason, count(*) AS lines,
       count(DISTINCT v.value) AS distinct_lines, min(v.value) AS example
FROM validity v LEFT JOIN lay ON lay.position = v.bad_slot
WHERE NOT v.is_valid GROUP BY 1"""

ARCHIVE_PROFILE = with_ctes(VALIDITY_CTES) + """
SELECT fo.folder, count(*) AS lines, count(DISTINCT v.value) AS distinct_lines,
       count(*) FILTER (WHERE NOT v.is_valid) AS invalid_lines,
       min(CASE WHEN v.is_valid THEN try_strptime(nullif(v.f[4], ''), '%Y-%m-%d %H:%M:%S.%g') END) AS min_collected_at,
       max(CASE WHEN v.is_valid THEN try_strptime(nullif(v.f[4], ''), '%Y-%m-%d %H:%M:%S.%g') END) AS max_collected_at
FROM validity v JOIN folders fo USING (occ) GROUP BY fo.folder"""

ENVELOPE_SHAPE_COUNTS = with_ctes(VALIDITY_CTES, ENTITY_CTES) + """,
per_doc AS (
  SELECT env.occ, env.field_name,
         CASE WHEN json_type(env.data) = 'ARRAY' THEN 'array' WHEN json_type(env.data) = 'OBJECT' THEN 'object' ELSE 'other' END AS shape,
         (SELECT count(*) FROM entities e WHERE e.occ = env.occ AND e.field_name = env.field_name) AS n
  FROM envs env
)
SELECT field_name, shape, count(*) AS lines, sum(n) AS entities FROM per_doc GROUP BY 1, 2"""

ENTITY_SCHEMA_COUNTS = with_ctes(VALIDITY_CTES, ENTITY_CTES) + f"""
SELECT field_name, schema, count(*) AS entities, count(DISTINCT occ) AS lines,
       {_key_ok('schema')} AS well_formed
FROM entities GROUP BY field_name, schema"""

SCHEMA_KEY_PARSE = with_ctes(VALIDITY_CTES, ENTITY_CTES) + f"""
SELECT schema, {_key_ok('schema')} AS is_valid,
       CASE WHEN {_key_ok('schema')} THEN regexp_extract(schema, {_KEY}, 1) END AS vendor,
       CASE WHEN {_key_ok('schema')} THEN regexp_extract(schema, {_KEY}, 2) END AS name,
       CASE WHEN {_key_ok('schema')} THEN regexp_extract(schema, {_KEY}, 3) END AS format,
       CASE WHEN {_key_ok('schema')} THEN CAST(regexp_extract(schema, {_KEY}, 4) AS INTEGER) END AS model,
       CASE WHEN {_key_ok('schema')} THEN CAST(regexp_extract(schema, {_KEY}, 5) AS INTEGER) END AS revision,
       CASE WHEN {_key_ok('schema')} THEN CAST(regexp_extract(schema, {_KEY}, 6) AS INTEGER) END AS addition,
       count(*) AS entities
FROM entities WHERE schema IS NOT NULL GROUP BY schema"""

SCHEMA_MATCH = with_ctes(VALIDITY_CTES, ENTITY_CTES) + f"""
SELECT schema, count(*) AS entities FROM entities
WHERE schema IS NOT NULL AND {_fits('schema', "'" + Q.EXAMPLE_SCHEMA_CRITERION + "'")}
GROUP BY schema"""

TOP_IDENTIFIER_VALUES = with_ctes(VALIDITY_CTES) + f""",
counted AS (
  SELECT v.f[(SELECT position FROM lay WHERE field_name = '{Q.TOP_FIELD}') + 1] AS field_value, count(*) AS lines
  FROM validity v WHERE v.is_valid GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, field_value) AS INTEGER) AS rank, field_value, lines,
       lines / (SELECT count(*) FROM event_archive) AS share
FROM counted WHERE field_value <> ''
ORDER BY lines DESC, field_value LIMIT {Q.TOP_K}"""

CRITERIA_VALIDATE = with_ctes(_ALL) + "\nSELECT file, line_no, valid, errors FROM cchecked WHERE NOT blank"
CRITERIA_DECODE = with_ctes(_ALL) + "\nSELECT * FROM decoded"
CRITERIA_GATE = with_ctes(_ALL) + "\nSELECT file, line_no, errors FROM cchecked WHERE NOT blank AND NOT valid"
CRITERIA_LOAD = with_ctes(_CLEAN) + "\nSELECT * FROM decoded"
CRITERIA_ERROR_SUMMARY = with_ctes(_ALL) + """
SELECT file, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank_lines,
       count(*) FILTER (WHERE NOT blank AND valid) AS valid_lines,
       count(*) FILTER (WHERE NOT blank AND NOT valid) AS invalid_lines,
       (SELECT count(*) FROM (SELECT DISTINCT kind, field_name, schema_criterion, json_path, match_value
                              FROM decoded d WHERE d.file = c.file)) AS distinct_criteria
FROM cchecked c GROUP BY file"""
CRITERIA_DEDUP = with_ctes(_ALL) + """
SELECT kind, field_name, schema_criterion, json_path, match_value, count(*) AS occurrences,
       arg_min(file, (file, line_no)) AS first_file, arg_min(line_no, (file, line_no)) AS first_line_no
FROM decoded GROUP BY ALL"""
CRITERIA_SELECTORS = with_ctes(_ALL) + """
SELECT kind, field_name, schema_criterion, json_path,
       list_sort(list(DISTINCT match_value)) AS match_values, count(DISTINCT match_value) AS value_count,
       count(*) AS lines
FROM decoded GROUP BY kind, field_name, schema_criterion, json_path"""

FLAG_MATCHES = MATCHING_CTES + "\nSELECT value, matched FROM flagged"
REMOVED_EVENTS = MATCHING_CTES + "\nSELECT value FROM flagged WHERE matched"
RETAINED_EVENTS = MATCHING_CTES + "\nSELECT value FROM flagged WHERE NOT matched"
PROPORTION_GUARD = MATCHING_CTES + f"""
SELECT count(*) AS total_lines, count(*) FILTER (WHERE matched) AS matched_lines,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE matched)) / count(*) END AS proportion,
       coalesce(count(*) > 0 AND (count(*) FILTER (WHERE matched)) / count(*) >= {Q.MAX_PROPORTION}, false) AS tripped
FROM flagged"""
REMOVAL_AUDIT = MATCHING_CTES + """
SELECT h.value, h.file, h.line_no, count(*) AS occurrences FROM hits h GROUP BY ALL"""
REMOVAL_BY_FOLDER = MATCHING_CTES + """
SELECT fo.folder, count(*) AS lines, count(*) FILTER (WHERE matched) AS removed_lines,
       count(*) FILTER (WHERE NOT matched) AS retained_lines, count(*) FILTER (WHERE NOT is_valid) AS invalid_lines
FROM flagged JOIN folders fo USING (occ) GROUP BY fo.folder"""
REMOVAL_BY_SCHEMA = MATCHING_CTES + """
SELECT nullif(f[6], '') AS event_type, nullif(f[126], '') AS schema_vendor, nullif(f[127], '') AS schema_name,
       count(*) AS removed_lines, count(DISTINCT nullif(f[7], '')) AS distinct_event_ids
FROM flagged WHERE matched GROUP BY ALL"""
RETAINED_SIBLINGS_OF_REMOVED = MATCHING_CTES + """
SELECT value, nullif(f[7], '') AS event_id FROM flagged
WHERE NOT matched AND nullif(f[7], '') IN (SELECT nullif(f[7], '') FROM flagged WHERE matched)"""

CRITERION_HIT_COUNTS = MATCHING_ALL_CTES + """
SELECT d.file, d.line_no, count(h.occ) AS hit_lines, count(DISTINCT h.value) AS distinct_hit_lines
FROM decoded d LEFT JOIN hits h ON h.file = d.file AND h.line_no = d.line_no GROUP BY d.file, d.line_no"""
UNMATCHED_CRITERIA = MATCHING_ALL_CTES + """
SELECT * FROM decoded d WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.file = d.file AND h.line_no = d.line_no)"""
CRITERIA_OVER_LIMIT = MATCHING_ALL_CTES + f""",
counts AS (
  SELECT d.file, d.line_no, count(h.occ) AS hit_lines
  FROM decoded d LEFT JOIN hits h ON h.file = d.file AND h.line_no = d.line_no GROUP BY d.file, d.line_no
)
SELECT file, line_no, hit_lines, hit_lines / (SELECT count(*) FROM event_archive) AS proportion
FROM counts WHERE (SELECT count(*) FROM event_archive) > 0
  AND hit_lines / (SELECT count(*) FROM event_archive) >= {Q.MAX_PROPORTION}"""
SELECTOR_HIT_COUNTS = MATCHING_ALL_CTES + """,
sel_hits AS (
  SELECT d.kind, d.field_name, d.schema_criterion, d.json_path, h.occ, d.match_value
  FROM hits h JOIN decoded d ON d.file = h.file AND d.line_no = h.line_no
)
SELECT d.kind, d.field_name, d.schema_criterion, d.json_path,
       count(DISTINCT d.match_value) AS value_count,
       (SELECT count(DISTINCT s.occ) FROM sel_hits s WHERE s.kind = d.kind AND s.field_name = d.field_name
          AND s.schema_criterion IS NOT DISTINCT FROM d.schema_criterion AND s.json_path IS NOT DISTINCT FROM d.json_path) AS hit_lines,
       (SELECT count(DISTINCT s.match_value) FROM sel_hits s WHERE s.kind = d.kind AND s.field_name = d.field_name
          AND s.schema_criterion IS NOT DISTINCT FROM d.schema_criterion AND s.json_path IS NOT DISTINCT FROM d.json_path) AS hit_values
FROM decoded d GROUP BY d.kind, d.field_name, d.schema_criterion, d.json_path"""
PATH_VALUE_INDEX = MATCHING_ALL_CTES + """,
sel_cands AS (
  SELECT DISTINCT c.occ, d.kind, d.field_name, d.schema_criterion, d.json_path, c.text
  FROM cands c JOIN decoded d ON d.file = c.file AND d.line_no = c.line_no
  WHERE c.text IS NOT NULL AND NOT (d.kind = 'field' AND d.match_value = '')
)
SELECT kind, field_name, schema_criterion, json_path, text AS candidate, count(*) AS lines
FROM sel_cands GROUP BY ALL"""
NEAR_MISS_CRITERIA = MATCHING_ALL_CTES + """,
misses AS (
  SELECT * FROM decoded d WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.file = d.file AND h.line_no = d.line_no)
    AND NOT (d.kind = 'field' AND d.match_value = '')
)
SELECT m.file, m.line_no, m.match_value, count(DISTINCT c.occ) AS near_lines
FROM misses m JOIN cands c ON c.file = m.file AND c.line_no = m.line_no
WHERE c.text IS NOT NULL
  AND lower(regexp_replace(c.text, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(m.match_value, '^\\s+|\\s+$', '', 'g'))
GROUP BY ALL"""

_DECODE_TYPES = {
    "app_id": "string", "platform": "string", "processed_at": "timestamp", "collected_at": "timestamp",
    "created_at": "timestamp", "event_type": "string", "event_id": "string", "txn_id": "int",
    "user_id": "string", "user_ipaddress": "string", "user_fingerprint": "bigint", "session_index": "int",
    "visitor_id": "string", "network_id": "string", "geo_country": "string", "page_url": "string",
    "contexts": "string", "unstruct_event": "string", "derived_contexts": "string",
    "occurred_at": "timestamp", "schema_vendor": "string", "schema_name": "string", "schema_version": "string",
}


def _decoded_column(name: str, type_: str) -> str:
    text = f"nullif(v.f[(SELECT position FROM lay WHERE field_name = '{name}') + 1], '')"
    if type_ == "int":
        return f"TRY_CAST({text} AS INTEGER) AS {name}"
    if type_ == "bigint":
        return f"TRY_CAST({text} AS BIGINT) AS {name}"
    if type_ == "timestamp":
        return f"try_strptime({text}, '%Y-%m-%d %H:%M:%S.%g') AS {name}"
    return f"{text} AS {name}"


EVENT_DECODE = (
    with_ctes(VALIDITY_CTES)
    + "\nSELECT v.value, "
    + ", ".join(_decoded_column(c, _DECODE_TYPES[c]) for c in Q.DECODED_COLUMNS)
    + "\nFROM validity v WHERE v.is_valid"
)

JSON_PATH_EXTRACT = with_ctes(VALIDITY_CTES, ENTITY_CTES) + f""",
targets AS (
  SELECT row_number() OVER () AS tid, value, position, schema, data AS node,
         regexp_extract_all('{Q.EXAMPLE_PATH}', {_STEP}) AS st
  FROM entities WHERE field_name = '{Q.EXAMPLE_PATH_FIELD}'
),{_walk('targets')}
SELECT t.value, t.position, t.schema, w.text FROM walked w JOIN targets t USING (tid) WHERE w.text IS NOT NULL"""


def _single_selector(field: str, criterion: str, path: str, shape: str) -> str:
    return with_ctes(VALIDITY_CTES, ENTITY_CTES, _ALL) + f""",
targets AS (
  SELECT row_number() OVER () AS tid, e.occ, e.value, e.data AS node,
         regexp_extract_all('{path}', {_STEP}) AS st
  FROM entities e JOIN envs env ON env.occ = e.occ AND env.field_name = e.field_name
  WHERE e.field_name = '{field}' AND json_type(env.data) = '{shape}'
    AND {_fits('e.schema', "'" + criterion + "'")}
),{_walk('targets')},
matched AS (
  SELECT DISTINCT t.occ, t.value FROM walked w JOIN targets t USING (tid)
  WHERE w.text IN (SELECT match_value FROM decoded)
)
SELECT value FROM matched"""


JSON_OBJECT_MATCH = _single_selector(*Q.OBJECT_SELECTOR, "OBJECT")
JSON_ARRAY_MATCH = _single_selector(*Q.ARRAY_SELECTOR, "ARRAY")
FIELD_MATCH = with_ctes(VALIDITY_CTES, _ALL) + f"""
SELECT v.value FROM validity v
WHERE v.is_valid AND v.f[(SELECT position FROM lay WHERE field_name = '{Q.FIELD_SELECTOR}') + 1]
      IN (SELECT match_value FROM decoded WHERE match_value <> '')"""

CRITERIA_SCHEMA_COVERAGE = with_ctes(VALIDITY_CTES, ENTITY_CTES, _ALL) + f""",
sel AS (SELECT DISTINCT field_name, schema_criterion, json_path FROM decoded WHERE kind = 'json'),
targets AS (
  SELECT row_number() OVER () AS tid, s.field_name, s.schema_criterion, s.json_path, e.data AS node,
         regexp_extract_all(s.json_path, {_STEP}) AS st
  FROM sel s JOIN entities e ON e.field_name = s.field_name
  WHERE {_fits('e.schema', 's.schema_criterion')}
),{_walk('targets')}
SELECT s.field_name, s.schema_criterion, s.json_path,
       (SELECT count(*) FROM targets t WHERE t.field_name = s.field_name AND t.schema_criterion = s.schema_criterion
          AND t.json_path = s.json_path) AS fitting_entities,
       (SELECT count(*) FROM targets t JOIN walked w USING (tid) WHERE w.text IS NOT NULL AND t.field_name = s.field_name
          AND t.schema_criterion = s.schema_criterion AND t.json_path = s.json_path) AS string_results
FROM sel s"""

INVALID_LINE_EXPOSURE = with_ctes(VALIDITY_CTES, _ALL) + """,
bad_lines AS (SELECT value, count(*) AS occurrences FROM validity WHERE NOT is_valid GROUP BY value)
SELECT b.value, d.file, d.line_no, b.occurrences
FROM bad_lines b JOIN decoded d ON d.match_value <> '' AND contains(b.value, d.match_value)"""

GUARD_ESTIMATE_SAMPLED = MATCHING_CTES + f""",
totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE matched) AS m FROM flagged)
SELECT n AS sampled_lines, m AS sampled_matched, CASE WHEN n > 0 THEN m / n END AS estimate,
       CASE WHEN n > 0 THEN m / n END AS low, CASE WHEN n > 0 THEN m / n END AS high
FROM totals WHERE n <= greatest(100000, ceil({Q.SAMPLE_FRACTION} * n))"""

REFERENCE_SQL = {
    "event_decode": EVENT_DECODE,
    "json_path_extract": JSON_PATH_EXTRACT,
    "json_object_match": JSON_OBJECT_MATCH,
    "json_array_match": JSON_ARRAY_MATCH,
    "field_match": FIELD_MATCH,
    "criteria_schema_coverage": CRITERIA_SCHEMA_COVERAGE,
    "invalid_line_exposure": INVALID_LINE_EXPOSURE,
    "guard_estimate_sampled": GUARD_ESTIMATE_SAMPLED,
    "event_split": EVENT_SPLIT,
    "event_validity": EVENT_VALIDITY,
    "invalid_line_report": INVALID_LINE_REPORT,
    "archive_profile": ARCHIVE_PROFILE,
    "envelope_shape_counts": ENVELOPE_SHAPE_COUNTS,
    "entity_schema_counts": ENTITY_SCHEMA_COUNTS,
    "schema_key_parse": SCHEMA_KEY_PARSE,
    "schema_match": SCHEMA_MATCH,
    "top_identifier_values": TOP_IDENTIFIER_VALUES,
    "criteria_validate": CRITERIA_VALIDATE,
    "criteria_decode": CRITERIA_DECODE,
    "criteria_gate": CRITERIA_GATE,
    "criteria_load": CRITERIA_LOAD,
    "criteria_error_summary": CRITERIA_ERROR_SUMMARY,
    "criteria_dedup": CRITERIA_DEDUP,
    "criteria_selectors": CRITERIA_SELECTORS,
    "flag_matches": FLAG_MATCHES,
    "removed_events": REMOVED_EVENTS,
    "retained_events": RETAINED_EVENTS,
    "removal_audit": REMOVAL_AUDIT,
    "removal_by_folder": REMOVAL_BY_FOLDER,
    "removal_by_schema": REMOVAL_BY_SCHEMA,
    "retained_siblings_of_removed": RETAINED_SIBLINGS_OF_REMOVED,
    "criterion_hit_counts": CRITERION_HIT_COUNTS,
    "unmatched_criteria": UNMATCHED_CRITERIA,
    "criteria_over_limit": CRITERIA_OVER_LIMIT,
    "selector_hit_counts": SELECTOR_HIT_COUNTS,
    "path_value_index": PATH_VALUE_INDEX,
    "near_miss_criteria": NEAR_MISS_CRITERIA,
}
