"""Expected results as SQL (DuckDB dialect) for the catalogue jobs with exact results.

Each constant states, over the catalogue tables registered as views under
their own names, what one job in catalog_jobs returns. The tests run both
and compare the multisets of rows. Single-folder jobs use the folders of the
feed with the lowest id, as catalog_jobs does by default. Jobs whose result
involves random draws or estimates have no entry here; their tests check
laws instead.
"""

from __future__ import annotations


def _fields(x: str) -> str:
    # Split at every comma, dropping empty fields at the end.
    return f"(CASE WHEN rtrim({x}, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim({x}, ','), ',') END)"


def _trim(x: str) -> str:
    # Trim code points U+0000 to U+0020 from both ends.
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _key(line: str, pos: str) -> str:
    return _trim(f"{_fields(line)}[{pos} + 1]")


def _reason(line: str, pos: str) -> str:
    return (
        f"(CASE WHEN {pos} IS NULL THEN 'no_mapping' "
        f"WHEN {_fields(line)}[{pos} + 1] IS NULL THEN 'short_row' "
        f"WHEN {_key(line, pos)} = '' THEN 'blank_key' END)"
    )


def _lines(table: str, name: str) -> str:
    return f"""{name} AS (
  SELECT regexp_replace(path, '/[^/]*$', '') AS folder, path, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM {table} WHERE suffix(path, '.csv'))"""


_FIRST_FEED = """first_feed AS (
  SELECT 'landing/feed-' || CAST(min(feed_id) AS VARCHAR) || '/type1' AS left_folder,
         'landing/feed-' || CAST(min(feed_id) AS VARCHAR) || '/type2' AS right_folder
  FROM landed_files)"""

_HEADERS = f"""{_lines('manifest_lines', 'l1')},
{_lines('slot_lines', 'l2')},
h1 AS (SELECT folder, arg_min(line, path) AS header FROM l1 WHERE line_no = 1 GROUP BY folder),
h2 AS (SELECT folder, arg_min(line, path) AS header FROM l2 WHERE line_no = 1 GROUP BY folder)"""

# One row per feed with both header lines, the name lists and the join key.
_FEEDS = f"""{_HEADERS},
feeds AS (SELECT DISTINCT feed_id,
            'landing/feed-' || CAST(feed_id AS VARCHAR) || '/type1' AS left_folder,
            'landing/feed-' || CAST(feed_id AS VARCHAR) || '/type2' AS right_folder
          FROM landed_files),
fh AS (
  SELECT f.*, a.header AS lh, b.header AS rh,
         {_fields('a.header')} AS ln, {_fields('b.header')} AS rn
  FROM feeds f LEFT JOIN h1 a ON a.folder = f.left_folder LEFT JOIN h2 b ON b.folder = f.right_folder),
fk AS (
  SELECT *, list_filter(ln, lambda x: list_contains(rn, x))[1] AS kname FROM fh),
mapping AS (
  SELECT feed_id, left_folder, right_folder,
         CASE WHEN lh IS NULL OR lh = '' OR rh IS NULL OR rh = '' THEN 'no_header'
              WHEN kname IS NULL THEN 'no_shared_name' ELSE 'ok' END AS status,
         kname AS name,
         CAST(list_position(ln, kname) - 1 AS INTEGER) AS left_pos,
         CAST(list_position(rn, kname) - 1 AS INTEGER) AS right_pos
  FROM fk),
ok AS (SELECT * FROM mapping WHERE status = 'ok'),
lk AS (SELECT o.feed_id, l.path, l.line, {_key('l.line', 'o.left_pos')} AS key
       FROM l1 l JOIN ok o ON l.folder = o.left_folder),
rk AS (SELECT o.feed_id, l.path, l.line, {_key('l.line', 'o.right_pos')} AS key
       FROM l2 l JOIN ok o ON l.folder = o.right_folder),
lv AS (SELECT * FROM lk WHERE key IS NOT NULL AND key <> ''),
rv AS (SELECT * FROM rk WHERE key IS NOT NULL AND key <> '')"""

# The first feed's two folders, their key and valid keyed lines.
_PAIR = f"""{_FEEDS},
pair AS (SELECT m.* FROM mapping m JOIN first_feed f ON m.left_folder = f.left_folder),
plv AS (SELECT key, line FROM lv WHERE feed_id = (SELECT feed_id FROM pair)),
prv AS (SELECT key, line FROM rv WHERE feed_id = (SELECT feed_id FROM pair))"""

MATCH_FILES_SQL = f"""
WITH {_FIRST_FEED},
listed AS (SELECT path FROM landed_files
           WHERE regexp_replace(path, '/[^/]*$', '') = (SELECT left_folder FROM first_feed)
             AND suffix(path, '.csv')),
all_lines AS (SELECT path, line FROM manifest_lines UNION ALL SELECT path, line FROM slot_lines)
SELECT l.path, CAST(coalesce(sum(strlen(x.line) + 1), 0) AS BIGINT) AS length
FROM listed l LEFT JOIN all_lines x ON x.path = l.path
GROUP BY l.path
"""

SCAN_LINES_SQL = f"""
WITH {_FIRST_FEED}, {_lines('manifest_lines', 'l1')}
SELECT line FROM l1 WHERE folder = (SELECT left_folder FROM first_feed)
"""

SAMPLE_ANY_SQL = """
SELECT path, feed_id, landed_at FROM landed_files ORDER BY path LIMIT 1
"""

DISCOVER_HEADER_SQL = f"""
WITH {_FIRST_FEED}, {_lines('manifest_lines', 'l1')},
h AS (SELECT arg_min(line, path) AS header FROM l1
      WHERE line_no = 1 AND folder = (SELECT left_folder FROM first_feed)),
n AS (SELECT {_fields('header')} AS names FROM h WHERE header <> '')
SELECT CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS pos, unnest(names) AS name FROM n
"""

DISCOVER_JOIN_KEY_SQL = f"""
WITH {_FIRST_FEED}, {_PAIR}
SELECT name, left_pos, right_pos FROM pair WHERE status = 'ok'
"""

EXTRACT_KEY_SQL = f"""
WITH {_FIRST_FEED}, {_PAIR}
SELECT {_key('l.line', 'p.left_pos')} AS key, l.line
FROM l1 l JOIN first_feed f ON l.folder = f.left_folder LEFT JOIN pair p ON true
"""

FILTER_VALID_KEYS_SQL = f"""
WITH {_FIRST_FEED}, {_PAIR}
SELECT key, line FROM plv
"""

COGROUP_BY_KEY_SQL = f"""
WITH {_FIRST_FEED}, {_PAIR},
gl AS (SELECT key, count(*) AS n, list_sort(list(line)) AS lines FROM plv GROUP BY key),
gr AS (SELECT key, count(*) AS n, list_sort(list(line)) AS lines FROM prv GROUP BY key)
SELECT coalesce(gl.key, gr.key) AS key,
       CAST(coalesce(gl.n, 0) AS BIGINT) AS left_rows,
       CAST(coalesce(gr.n, 0) AS BIGINT) AS right_rows,
       coalesce(gl.lines, []::VARCHAR[]) AS left_lines,
       coalesce(gr.lines, []::VARCHAR[]) AS right_lines
FROM gl FULL OUTER JOIN gr ON gl.key = gr.key
"""

KEEP_MATCHED_SQL = f"""
WITH {_FIRST_FEED}, {_PAIR}
SELECT key, line FROM plv WHERE key IN (SELECT key FROM prv)
"""

DISCOVER_HEADERS_ALL_FOLDERS_SQL = f"""
WITH {_HEADERS},
h AS (SELECT * FROM h1 WHERE suffix(folder, '/type1') UNION ALL SELECT * FROM h2 WHERE suffix(folder, '/type2')),
n AS (SELECT folder, {_fields('header')} AS names FROM h WHERE header <> '')
SELECT folder, CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS pos, unnest(names) AS name FROM n
"""

DISCOVER_JOIN_KEYS_ALL_FEEDS_SQL = f"""
WITH {_FEEDS}
SELECT feed_id, name, left_pos, right_pos, status FROM mapping
"""

FILES_WITH_FOREIGN_HEADER_SQL = f"""
WITH {_HEADERS},
firsts AS (SELECT folder, path, line FROM l1 WHERE line_no = 1 AND suffix(folder, '/type1')
           UNION ALL SELECT folder, path, line FROM l2 WHERE line_no = 1 AND suffix(folder, '/type2')),
h AS (SELECT * FROM h1 WHERE suffix(folder, '/type1') UNION ALL SELECT * FROM h2 WHERE suffix(folder, '/type2'))
SELECT f.folder, f.path, f.line AS first_line
FROM firsts f JOIN h ON h.folder = f.folder
WHERE h.header <> ''
  AND (CASE WHEN starts_with(f.line, chr(65279)) THEN substr(f.line, 2) ELSE f.line END)
      <> (CASE WHEN starts_with(h.header, chr(65279)) THEN substr(h.header, 2) ELSE h.header END)
"""

DROPPED_ROWS_BY_REASON_SQL = f"""
WITH {_FEEDS},
m AS (SELECT * FROM mapping WHERE status <> 'no_header'),
r AS (SELECT m.feed_id, 'type1' AS side, {_reason('l.line', 'm.left_pos')} AS reason
      FROM l1 l JOIN m ON l.folder = m.left_folder
      UNION ALL
      SELECT m.feed_id, 'type2' AS side, {_reason('l.line', 'm.right_pos')} AS reason
      FROM l2 l JOIN m ON l.folder = m.right_folder)
SELECT feed_id, side, reason, CAST(count(*) AS BIGINT) AS rows
FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

DROPPED_LINES_ALL_FEEDS_SQL = f"""
WITH {_FEEDS},
m AS (SELECT * FROM mapping WHERE status <> 'no_header'),
r AS (SELECT m.feed_id, 'type1' AS side, l.path, l.line, {_reason('l.line', 'm.left_pos')} AS reason
      FROM l1 l JOIN m ON l.folder = m.left_folder
      UNION ALL
      SELECT m.feed_id, 'type2' AS side, l.path, l.line, {_reason('l.line', 'm.right_pos')} AS reason
      FROM l2 l JOIN m ON l.folder = m.right_folder)
SELECT feed_id, side, path, line, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT feed_id, 'type1' AS side, path, line, 'no_partner' AS reason FROM lv l
WHERE NOT EXISTS (SELECT 1 FROM rv r WHERE r.feed_id = l.feed_id AND r.key = l.key)
"""

UNMATCHED_LEFT_ROWS_SQL = f"""
WITH {_FEEDS}
SELECT feed_id, key, line FROM lv l
WHERE NOT EXISTS (SELECT 1 FROM rv r WHERE r.feed_id = l.feed_id AND r.key = l.key)
"""

_SIZES = """sizes AS (
  SELECT coalesce(a.feed_id, b.feed_id) AS feed_id, coalesce(a.key, b.key) AS key,
         CAST(coalesce(a.n, 0) AS BIGINT) AS left_rows, CAST(coalesce(b.n, 0) AS BIGINT) AS right_rows
  FROM (SELECT feed_id, key, count(*) AS n FROM lv GROUP BY ALL) a
  FULL OUTER JOIN (SELECT feed_id, key, count(*) AS n FROM rv GROUP BY ALL) b
  ON a.feed_id = b.feed_id AND a.key = b.key)"""

KEY_GROUP_SIZES_SQL = f"""
WITH {_FEEDS}, {_SIZES}
SELECT feed_id, key, left_rows, right_rows FROM sizes
"""

LARGEST_KEY_GROUPS_SQL = f"""
WITH {_FEEDS}, {_SIZES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY feed_id
                                        ORDER BY left_rows DESC, right_rows DESC, key ASC) AS rank
           FROM sizes)
SELECT feed_id, CAST(rank AS INTEGER) AS rank, key, left_rows, right_rows FROM ranked WHERE rank <= 10
"""

MATCH_RATE_BY_FEED_SQL = f"""
WITH {_FEEDS}, {_SIZES},
agg AS (SELECT feed_id, sum(left_rows) AS lk, sum(right_rows) AS rk,
               sum(CASE WHEN right_rows > 0 THEN left_rows ELSE 0 END) AS lm
        FROM sizes GROUP BY feed_id),
cnt AS (SELECT folder, count(*) AS n FROM l1 GROUP BY folder)
SELECT f.feed_id,
       CAST(coalesce(c.n, 0) AS BIGINT) AS left_lines,
       CAST(coalesce(a.lk, 0) AS BIGINT) AS left_keyed,
       CAST(coalesce(a.rk, 0) AS BIGINT) AS right_keyed,
       CAST(coalesce(a.lm, 0) AS BIGINT) AS left_matched,
       CASE WHEN coalesce(a.lk, 0) > 0 THEN CAST(a.lm AS DOUBLE) / a.lk END AS match_share
FROM feeds f LEFT JOIN cnt c ON c.folder = f.left_folder LEFT JOIN agg a ON a.feed_id = f.feed_id
"""

FILES_LANDED_TWICE_SQL = f"""
WITH {_HEADERS},
sides AS (SELECT * FROM l1 WHERE suffix(folder, '/type1') UNION ALL SELECT * FROM l2 WHERE suffix(folder, '/type2')),
files AS (SELECT folder, path, list(line ORDER BY line_no) AS content FROM sides GROUP BY folder, path),
ordered AS (SELECT f.*, first_value(f.path) OVER (PARTITION BY folder, content ORDER BY landed_at, f.path) AS first_path
            FROM files f JOIN landed_files x ON x.path = f.path)
SELECT path, first_path, CAST(len(content) AS BIGINT) AS lines FROM ordered WHERE path <> first_path
"""

KEYS_LOST_TO_SPELLING_SQL = f"""
WITH {_FEEDS}, {_SIZES},
s AS (SELECT *, lower(regexp_replace(key, '^[\\x00-\\x20\\x85\\pZ]+|[\\x00-\\x20\\x85\\pZ]+$', '', 'g')) AS spelling FROM sizes)
SELECT a.feed_id, a.key, b.key AS right_key, a.left_rows, b.right_rows
FROM s a JOIN s b ON a.feed_id = b.feed_id AND a.spelling = b.spelling
WHERE a.spelling <> '' AND a.left_rows > 0 AND a.right_rows = 0 AND b.right_rows > 0
"""

COMPARE_COLUMN_PAIRS_SQL = f"""
WITH {_FEEDS},
named AS (SELECT * FROM fk WHERE len(ln) > 0 AND len(rn) > 0),
a AS (SELECT n.feed_id, unnest(range(len(n.ln))) AS pos, {_fields('l.line')} AS f FROM l1 l JOIN named n ON l.folder = n.left_folder),
b AS (SELECT n.feed_id, unnest(range(len(n.rn))) AS pos, {_fields('l.line')} AS f FROM l2 l JOIN named n ON l.folder = n.right_folder),
av AS (SELECT feed_id, pos, {_trim('f[pos + 1]')} AS v, count(*) AS n FROM a GROUP BY ALL),
bv AS (SELECT DISTINCT feed_id, pos, {_trim('f[pos + 1]')} AS v FROM b)
SELECT av.feed_id, CAST(av.pos AS INTEGER) AS left_pos, CAST(bv.pos AS INTEGER) AS right_pos,
       any_value(n.ln[av.pos + 1]) AS left_name, any_value(n.rn[bv.pos + 1]) AS right_name,
       CAST(sum(av.n) AS BIGINT) AS left_matched, CAST(count(*) AS BIGINT) AS shared_values
FROM av JOIN bv ON av.feed_id = bv.feed_id AND av.v = bv.v JOIN named n ON n.feed_id = av.feed_id
WHERE av.v <> '' GROUP BY av.feed_id, av.pos, bv.pos
"""

ESTIMATE_KEY_OVERLAP_SQL = f"""
WITH {_FEEDS}, {_SIZES}
SELECT ok.feed_id, count(*) FILTER (left_rows > 0) AS left_keys, count(*) FILTER (right_rows > 0) AS right_keys,
       count(*) FILTER (left_rows > 0 AND right_rows > 0) AS shared_keys
FROM ok LEFT JOIN sizes ON sizes.feed_id = ok.feed_id GROUP BY ok.feed_id
"""

CHECK_RUN_INPUTS_SQL = f"""
WITH {_HEADERS},
runs AS (SELECT DISTINCT run_id, feed_id, type1_folder, type2_folder FROM feed_runs),
j AS (SELECT r.*, a.header AS lh, b.header AS rh,
             {_fields('a.header')} AS ln, {_fields('b.header')} AS rn
      FROM runs r LEFT JOIN h1 a ON a.folder = r.type1_folder LEFT JOIN h2 b ON b.folder = r.type2_folder)
SELECT run_id, feed_id,
       CASE WHEN type1_folder IS NULL OR type2_folder IS NULL THEN 'missing_option'
            WHEN lh IS NULL OR rh IS NULL THEN 'no_files'
            WHEN lh = '' OR rh = '' THEN 'no_header'
            WHEN len(list_filter(ln, lambda x: list_contains(rn, x))) = 0 THEN 'no_shared_name'
            ELSE 'ok' END AS outcome
FROM j
"""

# Name of each job in catalog_jobs -> its expected SQL.
EXPECTED_SQL = {
    "match_files": MATCH_FILES_SQL,
    "scan_lines": SCAN_LINES_SQL,
    "sample_any": SAMPLE_ANY_SQL,
    "discover_header": DISCOVER_HEADER_SQL,
    "discover_join_key": DISCOVER_JOIN_KEY_SQL,
    "extract_key": EXTRACT_KEY_SQL,
    "filter_valid_keys": FILTER_VALID_KEYS_SQL,
    "cogroup_by_key": COGROUP_BY_KEY_SQL,
    "keep_matched": KEEP_MATCHED_SQL,
    "discover_headers_all_folders": DISCOVER_HEADERS_ALL_FOLDERS_SQL,
    "discover_join_keys_all_feeds": DISCOVER_JOIN_KEYS_ALL_FEEDS_SQL,
    "files_with_foreign_header": FILES_WITH_FOREIGN_HEADER_SQL,
    "dropped_rows_by_reason": DROPPED_ROWS_BY_REASON_SQL,
    "dropped_lines_all_feeds": DROPPED_LINES_ALL_FEEDS_SQL,
    "unmatched_left_rows": UNMATCHED_LEFT_ROWS_SQL,
    "key_group_sizes": KEY_GROUP_SIZES_SQL,
    "largest_key_groups": LARGEST_KEY_GROUPS_SQL,
    "match_rate_by_feed": MATCH_RATE_BY_FEED_SQL,
    "estimate_key_overlap": ESTIMATE_KEY_OVERLAP_SQL,
    "files_landed_twice": FILES_LANDED_TWICE_SQL,
    "keys_lost_to_spelling": KEYS_LOST_TO_SPELLING_SQL,
    "compare_column_pairs": COMPARE_COLUMN_PAIRS_SQL,
    "check_run_inputs": CHECK_RUN_INPUTS_SQL,
}
