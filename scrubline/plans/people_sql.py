"""Reference SQL (DuckDB dialect) for the jobs on people, consent and bulk requests, used to test them.

It reads the tables of `reference_sql`, and `bulk_criteria`, `identity_links` and `consent_changes`.
"""

from __future__ import annotations

from scrubline.plans import queries as Q
from scrubline.plans import reference_sql as R

_FILES = ", ".join(f"'{f}'" for f in Q.BULK_FILES)
_BULK = R.criteria_ctes(f"WHERE file IN ({_FILES})", "bulk_criteria")
_FIELDS = "('network_id', 'user_id', 'visitor_id')"

# Identifiers of valid lines, their links in both directions, and everything each of them reaches.
_PEOPLE = f"""
held AS (
  SELECT v.occ, v.value, lay.field_name || '=' || v.f[lay.position + 1] AS node
  FROM validity v JOIN lay ON lay.field_name IN {_FIELDS} WHERE v.is_valid AND v.f[lay.position + 1] <> ''
),
told AS (
  SELECT field_a || '=' || value_a AS a, field_b || '=' || value_b AS b FROM identity_links
  WHERE field_a IN {_FIELDS} AND field_b IN {_FIELDS} AND value_a <> '' AND value_b <> ''
),
met AS (SELECT DISTINCT x.node AS a, y.node AS b FROM held x JOIN held y USING (occ) UNION SELECT a, b FROM told UNION SELECT b, a FROM told),
reach AS (SELECT DISTINCT a AS root, a AS node FROM met UNION SELECT r.root, m.b FROM reach r JOIN met m ON m.a = r.node),
person AS (SELECT root AS node, min(node) AS person FROM reach GROUP BY root),
asked AS (
  SELECT file, line_no, field_name || '=' || match_value AS node FROM decoded
  WHERE kind = 'field' AND field_name IN {_FIELDS} AND match_value <> ''
),
linked AS (
  SELECT file, line_no, node FROM asked UNION SELECT a.file, a.line_no, r.node FROM asked a JOIN reach r ON r.root = a.node
)"""

_ALL = R.with_ctes(R.VALIDITY_CTES, R.ENTITY_CTES, _BULK, R.HIT_CTES, _PEOPLE)
_NAMED = "split_part(node, '=', 1) AS field_name, substr(node, instr(node, '=') + 1) AS identifier"

LINKED_IDENTIFIERS = _ALL + f"\nSELECT file, line_no, {_NAMED} FROM linked"

ERASE_LINKED_PEOPLE = _ALL + """
SELECT value FROM flagged WHERE NOT matched AND occ NOT IN (SELECT h.occ FROM held h JOIN linked l USING (node))"""

PARTLY_ERASED_PEOPLE = _ALL + f""",
own AS (SELECT DISTINCT h.occ, p.person AS node, f.matched FROM held h JOIN person p USING (node) JOIN flagged f USING (occ)),
by_person AS (SELECT o.node, count(DISTINCT (h.file, h.line_no)) AS criteria_lines FROM own o JOIN hits h USING (occ) GROUP BY 1)
SELECT {_NAMED}, count(*) FILTER (WHERE matched) AS removed_lines, count(*) FILTER (WHERE NOT matched) AS retained_lines,
       any_value(criteria_lines) AS criteria_lines
FROM own JOIN by_person USING (node) GROUP BY node HAVING bool_or(matched) AND NOT bool_and(matched)"""

CRITERIA_OVERLAP = _ALL + """,
totals AS (SELECT file, line_no, count(*) AS n FROM hits GROUP BY 1, 2),
pairs AS (
  SELECT a.file AS file_a, a.line_no AS line_no_a, b.file AS file_b, b.line_no AS line_no_b, count(*) AS shared_lines
  FROM hits a JOIN hits b ON a.occ = b.occ AND a.file < b.file GROUP BY 1, 2, 3, 4
)
SELECT p.file_a, p.line_no_a, p.file_b, p.line_no_b,
       (x.kind, x.field_name, x.schema_criterion, x.json_path) IS NOT DISTINCT FROM (y.kind, y.field_name, y.schema_criterion, y.json_path) AS same_selector,
       p.shared_lines, s.n AS hit_lines_a, t.n AS hit_lines_b
FROM pairs p JOIN decoded x ON (x.file, x.line_no) = (p.file_a, p.line_no_a) JOIN decoded y ON (y.file, y.line_no) = (p.file_b, p.line_no_b)
JOIN totals s ON (s.file, s.line_no) = (p.file_a, p.line_no_a) JOIN totals t ON (t.file, t.line_no) = (p.file_b, p.line_no_b)"""

EXPORT_PEOPLE = _ALL + """
SELECT l.file, l.line_no, v.value,
       list_transform(list_filter(list_zip((SELECT list(field_name ORDER BY position) FROM lay), v.f), lambda x: x[2] <> ''), lambda x: (x[1], x[2])) AS fields,
       count(*) AS occurrences
FROM (SELECT DISTINCT l.file, l.line_no, h.occ FROM linked l JOIN held h USING (node)) l JOIN validity v USING (occ)
GROUP BY l.file, l.line_no, v.value, v.f"""

_COLLECTED = "try_strptime(v.f[(SELECT position FROM lay WHERE field_name = 'collected_at') + 1], '%Y-%m-%d %H:%M:%S.%g')"


def expired_people(since: str) -> str:
    """Lines that stay when people last seen before a time are removed."""
    return _ALL + f""",
seen AS (
  SELECT h.occ, coalesce(p.person, h.node) AS who, {_COLLECTED} AS seen_at
  FROM held h LEFT JOIN person p USING (node) JOIN validity v USING (occ)
),
expired AS (SELECT who FROM seen GROUP BY who HAVING max(seen_at) < TIMESTAMP '{since}')
SELECT value FROM validity WHERE occ NOT IN (SELECT occ FROM seen JOIN expired USING (who))"""


ERASE_WITHOUT_CONSENT = R.with_ctes(R.VALIDITY_CTES) + f""",
seen AS (
  SELECT v.occ, v.f[(SELECT position FROM lay WHERE field_name = 'visitor_id') + 1] AS visitor_id, {_COLLECTED} AS seen_at
  FROM validity v WHERE v.is_valid
),
answers AS (
  SELECT s.occ, arg_max(c.granted, (c.changed_at, c.change_id)) AS granted
  FROM seen s JOIN consent_changes c ON c.visitor_id = s.visitor_id AND c.changed_at <= s.seen_at
  WHERE c.granted IS NOT NULL AND s.visitor_id <> '' GROUP BY s.occ
)
SELECT value FROM validity WHERE occ NOT IN (SELECT occ FROM answers WHERE NOT granted)"""

#: For the jobs of `queries` that have the same name.
PEOPLE_SQL = {
    "criteria_overlap": CRITERIA_OVERLAP,
}
