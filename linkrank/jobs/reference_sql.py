"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each ``*_SQL`` constant runs over the tables registered as views under their
own names and returns the same rows as the job of that name. The tests run
both and compare. The SQL is written for clarity, not speed: ranks come from
eight unrolled, materialised update steps.
"""

from __future__ import annotations

ITERATIONS = 8
TAB = "chr(9)"
# Whitespace as the titles define it: space, tab, LF, VT, FF, CR.
WS = r"'[ \t\n\v\f\r]'"
# '[[', one or more characters that are not line terminators, ']]'.
LINK_RE = r"'\[\[[^\n\r\x{85}\x{2028}\x{2029}]+?\]\]'"


def norm(expr: str) -> str:
    return f"regexp_replace({expr}, {WS}, '_', 'g')"


def target(link: str) -> str:
    stop = (f"(CASE WHEN strpos({link}, '#') > 0 THEN strpos({link}, '#') "
            f"WHEN strpos({link}, '|') > 0 THEN strpos({link}, '|') "
            f"ELSE strpos({link}, ']') END)")
    return f"regexp_replace({norm(f'substr({link}, 3, {stop} - 3)')}, ',', '', 'g')"


def targets_of(body: str) -> str:
    """Normalised targets of a body, in order, empty ones dropped."""
    return (f"list_filter(list_transform(regexp_extract_all({body}, {LINK_RE}), "
            f"lambda l: {target('l')}), lambda t: t <> '')")


def parsed_ctes(source: str, keys: str = "dump_file, byte_offset") -> str:
    """CTEs pos3 (raw_title, body positions) and pages(keys, raw_title, title, body)."""
    return f"""
pos AS (SELECT {keys}, xml, strpos(xml, '<title>') AS t0, strpos(xml, '<text') AS x0 FROM {source}),
pos2 AS (SELECT *, CASE WHEN t0 > 0 THEN strpos(substr(xml, t0 + 7), '</title>') ELSE 0 END AS t1,
                   CASE WHEN x0 > 0 THEN strpos(substr(xml, x0 + 5), '>') ELSE 0 END AS g1 FROM pos),
pos3 AS (SELECT *, CASE WHEN t0 > 0 AND t1 > 0 THEN substr(xml, t0 + 7, t1 - 1) END AS raw_title,
                   x0 + 4 + g1 AS gt,
                   CASE WHEN x0 > 0 AND g1 > 0 THEN strpos(substr(xml, x0 + 4 + g1 + 1), '</text>')
                        ELSE 0 END AS c1 FROM pos2),
pages AS (SELECT {keys}, raw_title, {norm('raw_title')} AS title,
                 CASE WHEN c1 > 0 THEN substr(xml, gt + 1, c1 - 1) ELSE '' END AS body
          FROM pos3 WHERE raw_title IS NOT NULL AND raw_title <> '')"""


def graph_ctes(keys: str = "dump_file, byte_offset") -> str:
    """From pages: links, targets, vertices, alllinks (red included), edges."""
    return f"""
links AS (SELECT {keys}, title, regexp_extract_all(body, {LINK_RE}) AS links FROM pages),
targets AS (SELECT {keys}, title,
                   list_filter(list_transform(links, lambda l: {target('l')}), lambda t: t <> '')
                   AS targets FROM links),
vertices AS (SELECT DISTINCT title FROM pages),
alllinks AS (SELECT title AS src, unnest(list_distinct(targets)) AS dst FROM targets),
edges AS (SELECT src, dst FROM alllinks WHERE dst IN (SELECT title FROM vertices))"""


RECORDS = ("WITH rec AS (SELECT dump_file, byte_offset, any_value(xml) AS xml FROM wiki_records "
           "GROUP BY dump_file, byte_offset),") + parsed_ctes("rec") + "," + graph_ctes()


def rank_ctes(pages: str = "vertices", edges: str = "edges", n: str | None = None,
              iterations: int = ITERATIONS, initial: str | None = None,
              start: int = 0) -> str:
    """CTEs nn(n), deg(title, out_degree) and r{start}..r{iterations}(title, out_degree, rank).

    ``initial`` is a relation (title, rank) for iteration ``start``.
    """
    n_expr = n or f"(SELECT count(*) FROM {pages})"
    parts = [f"nn AS MATERIALIZED (SELECT CAST({n_expr} AS DOUBLE) AS n)",
             f"deg AS MATERIALIZED (SELECT p.title, count(e.src) AS out_degree FROM {pages} p "
             f"LEFT JOIN {edges} e ON e.src = p.title GROUP BY p.title)"]
    if initial is None:
        parts.append(f"r{start} AS MATERIALIZED (SELECT title, out_degree, "
                     f"1.0::DOUBLE / (SELECT n FROM nn) AS rank FROM deg)")
    else:
        parts.append(f"r{start} AS MATERIALIZED (SELECT d.title, d.out_degree, i.rank FROM deg d "
                     f"LEFT JOIN {initial} i ON i.title = d.title)")
    for k in range(start + 1, iterations + 1):
        parts.append(
            f"r{k} AS MATERIALIZED (SELECT d.title, d.out_degree, "
            f"CAST(0.15 AS DOUBLE) / (SELECT n FROM nn) + coalesce(s.recv, 0.0) * CAST(0.85 AS DOUBLE) "
            f"AS rank FROM deg d LEFT JOIN (SELECT e.dst, sum(p.rank / p.out_degree) AS recv "
            f"FROM {edges} e JOIN r{k - 1} p ON p.title = e.src WHERE p.rank IS NOT NULL "
            f"GROUP BY e.dst) s ON s.dst = d.title)")
    return ",\n".join(parts)


def report_of(rel: str, factor: float = 5.0) -> str:
    return (f"SELECT row_number() OVER (ORDER BY rank DESC, title) AS position, title, rank "
            f"FROM {rel} WHERE rank >= CAST({factor} AS DOUBLE) / (SELECT n FROM nn)")


def reports_1_8(prefix: str = "r") -> str:
    return " UNION ALL ".join(
        f"SELECT {k}::INTEGER AS iteration, position, title, rank FROM ({report_of(prefix + str(k))})"
        for k in (1, ITERATIONS))


def lists_of(pages: str, edges: str, key: str, other: str, name: str) -> str:
    return (f"SELECT p.title, coalesce(list_sort(list(e.{other}) FILTER (WHERE e.{other} IS NOT NULL)), "
            f"[]::VARCHAR[]) AS {name} FROM {pages} p LEFT JOIN {edges} e ON e.{key} = p.title "
            f"GROUP BY p.title")


# ---- scanned dump records ---------------------------------------------------

PARSE_PAGES_SQL = RECORDS + "\nSELECT dump_file, byte_offset, title, body FROM pages"
EXTRACT_LINKS_SQL = RECORDS + "\nSELECT dump_file, byte_offset, title, links FROM links"
NORMALIZE_LINKS_SQL = RECORDS + "\nSELECT dump_file, byte_offset, title, targets FROM targets"
DISTINCT_LINKS_SQL = RECORDS + "\nSELECT src, dst FROM alllinks"
PAGE_VERTICES_SQL = RECORDS + "\nSELECT title FROM vertices"
COUNT_PAGES_SQL = RECORDS + "\nSELECT count(*)::BIGINT AS n FROM vertices"
OUTLINK_LISTS_SQL = RECORDS + "\n" + lists_of("vertices", "edges", "src", "dst", "outlinks")
INLINK_LISTS_SQL = RECORDS + "\n" + lists_of("vertices", "edges", "dst", "src", "inlinks")
RANK_WIKI_RECORDS_SQL = RECORDS + ",\n" + rank_ctes() + "\n" + report_of(f"r{ITERATIONS}")
WANTED_PAGES_SQL = RECORDS + """
SELECT dst AS target, count(DISTINCT src)::BIGINT AS linking_pages, count(*)::BIGINT AS links
FROM alllinks WHERE dst NOT IN (SELECT title FROM vertices) GROUP BY dst"""
TOP_LINKED_PAGES_BY_NAMESPACE_SQL = RECORDS + """,
c AS (SELECT CASE WHEN dst LIKE 'File:%' THEN 'File' WHEN dst LIKE 'Category:%' THEN 'Category' ELSE 'none' END
             AS namespace, dst AS target, count(*)::BIGINT AS in_links FROM alllinks GROUP BY dst),
o AS (SELECT *, row_number() OVER (PARTITION BY namespace ORDER BY in_links DESC, target) AS position,
             rank() OVER (PARTITION BY namespace ORDER BY in_links DESC) AS place,
             (sum(in_links) OVER (PARTITION BY namespace))::BIGINT AS namespace_links FROM c)
SELECT namespace, position, target, in_links, target IN (SELECT title FROM vertices) AS is_page, namespace_links
FROM o WHERE place <= 100"""
DEAD_END_PAGES_SQL = RECORDS + """
SELECT v.title, (SELECT count(*) FROM edges e WHERE e.dst = v.title)::BIGINT AS in_degree
FROM vertices v WHERE v.title NOT IN (SELECT src FROM edges)"""
ORPHAN_PAGES_SQL = RECORDS + """
SELECT v.title, (SELECT count(*) FROM edges e WHERE e.src = v.title)::BIGINT AS out_degree
FROM vertices v WHERE v.title NOT IN (SELECT dst FROM edges WHERE src <> dst)"""
DUPLICATE_TITLE_RECORDS_SQL = RECORDS + """
SELECT p.title, count(*)::BIGINT AS records, list_sort(list(DISTINCT p.raw_title)) AS raw_titles,
       sum(len(list_distinct(t.targets)))::BIGINT AS edges
FROM pages p JOIN targets t USING (dump_file, byte_offset)
GROUP BY p.title HAVING count(*) >= 2"""
QUARANTINE_BAD_RECORDS_SQL = (
    "WITH rec AS (SELECT dump_file, byte_offset, any_value(xml) AS xml FROM wiki_records "
    "GROUP BY dump_file, byte_offset)," + parsed_ctes("rec") + """
SELECT dump_file, byte_offset,
       CASE WHEN raw_title IS NULL THEN 'no_title' ELSE 'empty_title' END AS reason
FROM pos3 WHERE raw_title IS NULL OR raw_title = ''""")
COMMA_TITLE_MISSES_SQL = RECORDS + """
SELECT v.title, replace(v.title, ',', '') AS missed_target, count(*)::BIGINT AS missed_links
FROM vertices v JOIN alllinks a ON a.dst = replace(v.title, ',', '')
WHERE strpos(v.title, ',') > 0 AND replace(v.title, ',', '') NOT IN (SELECT title FROM vertices)
GROUP BY v.title"""
GRAPH_SUMMARY_SQL = RECORDS + """,
degs AS (SELECT v.title,
                (SELECT count(*) FROM edges e WHERE e.src = v.title) AS outd,
                (SELECT count(*) FROM edges e WHERE e.dst = v.title) AS ind FROM vertices v)
SELECT (SELECT count(*) FROM (SELECT DISTINCT dump_file, byte_offset FROM wiki_records))::BIGINT AS records,
       (SELECT count(*) FROM vertices)::BIGINT AS pages,
       (SELECT count(*) FROM alllinks)::BIGINT AS all_links,
       (SELECT count(*) FROM edges)::BIGINT AS edges,
       (SELECT count(*) FROM edges WHERE src = dst)::BIGINT AS self_links,
       (SELECT count(*) FROM degs WHERE outd = 0)::BIGINT AS dead_ends,
       (SELECT count(*) FROM degs WHERE ind = 0)::BIGINT AS orphans,
       (SELECT coalesce(max(ind), 0) FROM degs)::BIGINT AS max_in_degree"""
RANK_CONVERGENCE_TRACE_SQL = RECORDS + ",\n" + rank_ctes() + "\n" + " UNION ALL ".join(
    f"SELECT {k}::INTEGER AS iteration, sum(c.rank) AS total, "
    f"coalesce(sum(CASE WHEN c.out_degree = 0 THEN c.rank END), 0.0) AS dead_end_rank, "
    f"sum(abs(c.rank - p.rank)) AS l1_change, max(abs(c.rank - p.rank)) AS max_change "
    f"FROM r{k} c JOIN r{k - 1} p USING (title)" for k in range(1, ITERATIONS + 1))
REPORT_CHANGES_SQL = RECORDS + ",\n" + rank_ctes() + f""",
both_ AS (SELECT a.title, a.rank AS rank_1, b.rank AS rank_8,
                 a.rank >= 5.0::DOUBLE / (SELECT n FROM nn) AS in_1,
                 b.rank >= 5.0::DOUBLE / (SELECT n FROM nn) AS in_8
          FROM r1 a JOIN r{ITERATIONS} b USING (title))
SELECT title, rank_1, rank_8, in_1, in_8,
       CASE WHEN in_1 AND in_8 THEN 'stayed' WHEN in_8 THEN 'entered' ELSE 'left' END AS status
FROM both_ WHERE in_1 OR in_8"""
WRITE_LINK_LISTS_SQL = RECORDS + f""",
ol AS ({lists_of("vertices", "edges", "src", "dst", "outlinks")})
SELECT title || {TAB} || array_to_string(outlinks, {TAB}) AS line FROM ol"""
WRITE_PAGE_COUNT_SQL = RECORDS + f"\nSELECT 'N=' || {TAB} || CAST(count(*) AS VARCHAR) AS line FROM vertices"

# ---- link export --------------------------------------------------------------

EXPORT = """WITH vertices AS (SELECT DISTINCT title FROM title_list WHERE title IS NOT NULL),
edges AS (SELECT src, dst FROM page_links
          WHERE dst IS NOT NULL AND dst <> '' AND dst IN (SELECT title FROM vertices))"""

DROP_RED_LINKS_SQL = EXPORT + "\nSELECT src, dst FROM edges"
REVERSE_EDGES_SQL = "SELECT dst AS src, src AS dst FROM page_links"
OUT_DEGREES_SQL = EXPORT + """
SELECT v.title, count(e.src)::BIGINT AS out_degree FROM vertices v
LEFT JOIN edges e ON e.src = v.title GROUP BY v.title"""
INIT_RANKS_SQL = EXPORT + """
SELECT title, 1.0::DOUBLE / (SELECT count(*) FROM vertices) AS rank FROM vertices"""
RANK_STEP_SQL = EXPORT + ",\n" + rank_ctes(iterations=1) + "\nSELECT title, rank FROM r1"
RANK_ITERATIONS_SQL = EXPORT + ",\n" + rank_ctes() + "\n" + " UNION ALL ".join(
    f"SELECT {k}::INTEGER AS iteration, title, rank FROM r{k}" for k in range(1, ITERATIONS + 1))
RANK_LINK_EXPORT_SQL = EXPORT + ",\n" + rank_ctes() + "\n" + report_of(f"r{ITERATIONS}")
TOP_LINKED_PAGES_SQL = EXPORT + """,
d AS (SELECT v.title, count(e.dst)::BIGINT AS in_degree FROM vertices v
      LEFT JOIN edges e ON e.dst = v.title GROUP BY v.title),
o AS (SELECT row_number() OVER (ORDER BY in_degree DESC, title) AS position, title, in_degree FROM d)
SELECT position, title, in_degree FROM o
WHERE in_degree >= (SELECT min(in_degree) FROM o WHERE position <= 100)"""
DEGREE_HISTOGRAM_SQL = EXPORT + """,
d AS (SELECT v.title, (SELECT count(*) FROM edges e WHERE e.dst = v.title) AS ind,
             (SELECT count(*) FROM edges e WHERE e.src = v.title) AS outd FROM vertices v)
SELECT 'in' AS direction, ind::BIGINT AS degree, count(*)::BIGINT AS pages FROM d GROUP BY ind
UNION ALL
SELECT 'out' AS direction, outd::BIGINT AS degree, count(*)::BIGINT AS pages FROM d GROUP BY outd"""
SELF_LINKED_PAGES_SQL = EXPORT + """
SELECT src AS title, count(*)::BIGINT AS self_links FROM edges WHERE src = dst GROUP BY src"""

# ---- link-list lines ------------------------------------------------------------

PARSED_OUTLINES = f"""parsed AS (SELECT string_split(line, {TAB}) AS f FROM outlink_lines WHERE line <> ''),
lines_ AS (SELECT f[1] AS title, list_filter(f[2:], lambda x: x <> '') AS outlinks FROM parsed)"""
COMBINED_OUTLINES = f"""WITH dl AS (SELECT DISTINCT line FROM outlink_lines WHERE line <> ''),
pl AS (SELECT string_split(line, {TAB}) AS f FROM dl),
items AS (SELECT f[1] AS title, unnest(list_filter(f[2:], lambda x: x <> '')) AS item FROM pl),
comb AS (SELECT t.title, coalesce(list_sort(list(i.item) FILTER (WHERE i.item IS NOT NULL)),
                                  []::VARCHAR[]) AS outlinks
         FROM (SELECT DISTINCT f[1] AS title FROM pl WHERE f[1] <> '') t
         LEFT JOIN items i ON i.title = t.title GROUP BY t.title),
ledges AS (SELECT title AS src, unnest(outlinks) AS dst FROM comb),
lpages AS (SELECT title FROM comb UNION SELECT dst FROM ledges)"""

READ_LINK_LISTS_SQL = "WITH " + PARSED_OUTLINES + "\nSELECT title, outlinks FROM lines_"
COUNT_LIST_PAGES_SQL = f"""
SELECT count(DISTINCT split_part(line, {TAB}, 1))::BIGINT AS n FROM outlink_lines
WHERE line <> '' AND split_part(line, {TAB}, 1) <> ''"""
VALIDATE_LIST_LINES_SQL = f"""
WITH t AS (SELECT line, CASE WHEN line = '' THEN 'empty'
                             WHEN strpos(line, {TAB}) = 0 THEN 'no_tab'
                             WHEN split_part(line, {TAB}, 1) = '' THEN 'empty_title' END AS shape
           FROM outlink_lines),
u AS (SELECT line, coalesce(shape, CASE WHEN row_number() OVER (PARTITION BY line, shape) > 1
                                        THEN 'duplicate' END) AS reason FROM t)
SELECT line, reason IS NULL AS valid, reason FROM u"""
INIT_RANK_STATE_SQL = COMBINED_OUTLINES + """
SELECT title, 1.0::DOUBLE / (SELECT count(*) FROM comb) AS rank, outlinks FROM comb"""
RANK_OUTLINK_LISTS_SQL = (COMBINED_OUTLINES + ",\n"
                          + rank_ctes("lpages", "ledges", n="(SELECT count(*) FROM comb)")
                          + "\n" + reports_1_8())
TRANSPOSED_INLINES = f"""WITH pl AS (SELECT string_split(line, {TAB}) AS f FROM inlink_lines WHERE line <> ''),
il AS (SELECT f[1] AS title, list_filter(f[2:], lambda x: x <> '') AS inl FROM pl WHERE f[1] <> ''),
tedges AS (SELECT unnest(inl) AS src, title AS dst FROM il),
tpages AS (SELECT title FROM il UNION SELECT src FROM tedges),
tlists AS ({lists_of("tpages", "tedges", "src", "dst", "outlinks")})"""
INLINKS_TO_OUTLINK_LISTS_SQL = TRANSPOSED_INLINES + "\nSELECT title, outlinks FROM tlists"
RANK_FROM_INLINK_LINES_SQL = (TRANSPOSED_INLINES + ",\n" + rank_ctes("tpages", "tedges")
                              + "\n" + reports_1_8())

# ---- saved rank state -------------------------------------------------------------

STATE = f"""WITH sp AS (SELECT line, string_split(line, {TAB}) AS f FROM rank_state_lines WHERE line <> ''),
sh AS (SELECT line, f, strpos(f[1], ', ') AS sep FROM sp),
sv AS (SELECT line, substr(f[1], 1, sep - 1) AS title, TRY_CAST(substr(f[1], sep + 2) AS DOUBLE) AS rank,
              list_filter(f[2:], lambda x: x <> '') AS outlinks, sep FROM sh),
valid AS (SELECT title, rank, outlinks FROM sv
          WHERE sep > 0 AND title <> '' AND rank IS NOT NULL AND isfinite(rank)),
st AS (SELECT title, max(rank) AS rank, list_sort(flatten(list(outlinks))) AS outlinks
       FROM (SELECT DISTINCT title, rank, outlinks FROM valid) GROUP BY title),
sedges AS (SELECT title AS src, unnest(outlinks) AS dst FROM st),
spages AS (SELECT title FROM st UNION SELECT dst FROM sedges),
sn AS (SELECT CAST(count(DISTINCT title) AS DOUBLE) AS n FROM valid)"""

READ_RANK_STATE_SQL = STATE + "\nSELECT title, rank, outlinks FROM valid"
RANK_CONTRIBUTIONS_SQL = STATE + """
SELECT title AS src, unnest(outlinks) AS dst, rank / len(outlinks) AS share FROM st
WHERE len(outlinks) > 0"""
FILTER_RANKS_SQL = STATE + "\nSELECT title, rank FROM st WHERE rank >= 5.0::DOUBLE / (SELECT n FROM sn)"
SORT_RANKS_SQL = STATE + """
SELECT row_number() OVER (ORDER BY rank DESC, title) AS position, title, rank FROM st"""
REPORT_RANKS_SQL = STATE + """
SELECT row_number() OVER (ORDER BY rank DESC, title) AS position, title, rank FROM st
WHERE rank >= 5.0::DOUBLE / (SELECT n FROM sn)"""
RANK_STATE_STEP_SQL = (STATE + ",\n" + rank_ctes("spages", "sedges", n="(SELECT n FROM sn)",
                                                 iterations=1, initial="st") + """
SELECT r.title, r.rank, coalesce(s.outlinks, []::VARCHAR[]) AS outlinks
FROM r1 r LEFT JOIN st s USING (title)""")
RESUME_RANK_STATE_SQL = (STATE + ",\n" + rank_ctes("spages", "sedges", n="(SELECT n FROM sn)",
                                                   initial="st", start=3)
                         + "\n" + report_of(f"r{ITERATIONS}"))

# ---- revisions ----------------------------------------------------------------------

LATEST = f"""WITH ed AS (SELECT edit_id, {norm('title')} AS title, rev_time, wikitext FROM page_edits),
lt AS (SELECT title, edit_id, rev_time, wikitext FROM ed
       QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_time DESC, edit_id DESC) = 1),
cur AS (SELECT * FROM lt WHERE wikitext IS NOT NULL),
cvertices AS (SELECT title FROM cur),
cedges AS (SELECT src, dst FROM (SELECT title AS src, unnest(list_distinct({targets_of('wikitext')})) AS dst
                                 FROM cur) WHERE dst IN (SELECT title FROM cvertices))"""

MERGE_LATEST_REVISIONS_SQL = LATEST + "\nSELECT title, edit_id, rev_time, wikitext FROM cur"
CURRENT_EDGES_SQL = LATEST + "\nSELECT src, dst FROM cedges"
CURRENT_INLINK_COUNTS_SQL = LATEST + """
SELECT v.title, count(e.dst)::BIGINT AS in_links FROM cvertices v
LEFT JOIN cedges e ON e.dst = v.title GROUP BY v.title"""
RANK_CURRENT_REVISIONS_SQL = (LATEST + ",\n" + rank_ctes("cvertices", "cedges") + "\n"
                              + report_of(f"r{ITERATIONS}"))
REVISION_LINK_CHANGES_SQL = f"""
WITH ed AS (SELECT edit_id, any_value({norm('title')}) AS title, any_value(rev_time) AS rev_time,
                   any_value(wikitext) AS wikitext FROM page_edits GROUP BY edit_id),
tg AS (SELECT edit_id, title, rev_time,
              list_sort(list_distinct({targets_of("coalesce(wikitext, '')")})) AS targets FROM ed),
pv AS (SELECT *, coalesce(lag(targets) OVER (PARTITION BY title ORDER BY rev_time, edit_id),
                          []::VARCHAR[]) AS prev FROM tg)
SELECT edit_id, title, rev_time,
       list_sort(list_filter(targets, lambda x: NOT list_contains(prev, x))) AS added,
       list_sort(list_filter(prev, lambda x: NOT list_contains(targets, x))) AS removed
FROM pv"""

MERGE_EDITS_INTO_DUMP_SQL = RECORDS + "," + LATEST.removeprefix("WITH ") + f""",
dtime AS (SELECT {norm('raw_title')} AS title,
                 max(try_cast(nullif(regexp_extract(rec.xml, '<timestamp>(.*?)</timestamp>', 1), '') AS TIMESTAMPTZ)) AS changed
          FROM pos3 JOIN rec USING (dump_file, byte_offset) WHERE raw_title <> '' GROUP BY 1),
won AS (SELECT lt.* FROM lt LEFT JOIN dtime d USING (title) WHERE d.changed IS NULL OR lt.rev_time >= d.changed),
merged AS (SELECT title, 'dump' AS source FROM vertices WHERE title NOT IN (SELECT title FROM won)
           UNION ALL SELECT title, 'edit' FROM won WHERE wikitext IS NOT NULL),
mlinks AS (SELECT src, dst FROM alllinks WHERE src NOT IN (SELECT title FROM won)
           UNION ALL SELECT title, unnest(list_distinct({targets_of('wikitext')})) FROM won WHERE wikitext IS NOT NULL),
medges AS (SELECT src, dst FROM mlinks WHERE dst IN (SELECT title FROM merged))
SELECT m.title, m.source, l.outlinks FROM merged m
JOIN ({lists_of('merged', 'medges', 'src', 'dst', 'outlinks')}) l USING (title)"""

# ---- link structure of the scanned records ------------------------------------------

RELATED_PAGES_SQL = RECORDS + """,
lk AS (SELECT DISTINCT src, dst FROM edges),
size AS (SELECT dst, count(*) AS n FROM lk GROUP BY dst),
pair AS (SELECT a.dst AS title, b.dst AS related, count(*) AS shared FROM lk a JOIN lk b ON a.src = b.src AND a.dst <> b.dst
         GROUP BY 1, 2),
alike AS (SELECT p.*, shared::DOUBLE / (x.n + y.n - shared) AS similarity FROM pair p
          JOIN size x ON x.dst = p.title JOIN size y ON y.dst = p.related)
SELECT title, row_number() OVER (PARTITION BY title ORDER BY similarity DESC, shared DESC, related) AS position,
       related, shared, similarity FROM alike QUALIFY position <= 10"""


def _loose(title: str) -> str:
    """Spelling of a title without what links get wrong."""
    name = f"replace(replace(split_part({title}, '|', 1), chr(160), '_'), ',', '')"
    name = f"trim(regexp_replace({name}, '_+', '_', 'g'), '_')"
    return f"lower({name}[1]) || {name}[2:]"


RED_LINK_REPAIRS_SQL = RECORDS + f""",
red AS (SELECT dst AS target, count(*) AS links FROM alllinks WHERE dst NOT IN (SELECT title FROM vertices) GROUP BY dst),
spelled AS (SELECT {_loose('title')} AS spelling, list_sort(list(title)) AS pages FROM vertices GROUP BY 1)
SELECT target, pages, links FROM red JOIN spelled ON spelling = {_loose('target')} WHERE spelling <> ''"""
