"""Reference SQL (DuckDB dialect) stating what several jobs return, over the raw input
tables registered as views under their own names. The tests compare the Spark jobs with
these queries. The deck parse here is written differently from the Spark one (lines are
unnested and the zone is the last marker seen, via a window), so the two cross-check
each other.
"""

AS_OF = "DATE '2024-05-15'"
SEASON_START = "DATE '2024-04-01'"

_WS = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '"


def _leading_int(expr: str) -> str:
    return (f"coalesce(TRY_CAST(replace(regexp_extract({expr}, '^[+-]?[0-9]+(_[0-9]+)*', 0), '_', '') "
            f"AS BIGINT), 0)")


def _json_element(expr: str) -> str:
    return (f"CASE json_type({expr}) WHEN 'BIGINT' THEN TRY_CAST({expr} AS BIGINT) "
            f"WHEN 'UBIGINT' THEN TRY_CAST({expr} AS BIGINT) "
            f"WHEN 'VARCHAR' THEN {_leading_int(f'json_extract_string({expr}, {chr(39)}${chr(39)})')} ELSE 0 END")


def _day_sql(text: str, now: str) -> str:
    """Event day of a stated time ``text`` relative to the timestamp ``now`` (UTC)."""
    today = f"CAST(timezone('UTC', {now}) AS DATE)"
    part = lambda k: f"TRY_CAST(split_part({text}, '-', {k}) AS INT)"
    ymd = (f"CASE WHEN regexp_full_match(coalesce({text}, ''), '[0-9]{{1,4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
           f"AND {part(1)} >= 1 THEN CAST(try_strptime(printf('%04d-%02d-%02d', {part(1)}, {part(2)}, {part(3)}), "
           f"'%Y-%m-%d') AS DATE) END")
    return f"""CASE WHEN {text} IS NULL OR {text} = '' THEN {today}
         WHEN lower({text}) = 'yesterday' THEN {today} - 1
         WHEN lower({text}) IN ('today', 'now') THEN {today}
         WHEN lower({text}) = 'tomorrow' THEN {today} + 1
         WHEN regexp_full_match({text}, '[0-9]+') AND TRY_CAST({text} AS BIGINT) <= 253402300799
           THEN CAST(timezone('UTC', to_timestamp(TRY_CAST({text} AS BIGINT))) AS DATE)
         ELSE coalesce({ymd}, {today})
    END"""


def _source_sql(raw: str) -> str:
    return (f"CASE {raw} WHEN 'athletic' THEN 'athletic' WHEN 'entertain' THEN 'entertainment' "
            f"WHEN 'entertainment' THEN 'entertainment' WHEN 'handWritten' THEN 'handwritten' "
            f"WHEN 'handwritten' THEN 'handwritten' ELSE 'unknown' END")


def _category_sql(raw: str) -> str:
    return f"CASE WHEN {raw} IN ('monster', 'spell', 'trap', 'side', 'ex') THEN {raw} ELSE 'unknown' END"


def _period_sql(raw: str) -> str:
    return f"CASE WHEN {raw} IN ('day', 'week', 'halfmonth', 'month', 'season') THEN {raw} ELSE 'day' END"


def _lower_bound_sql(as_of: str, period: str) -> str:
    return (f"CASE {period} WHEN 'day' THEN {as_of} - 1 WHEN 'week' THEN {as_of} - 7 "
            f"WHEN 'halfmonth' THEN {as_of} - 15 WHEN 'month' THEN {as_of} - 30 "
            f"ELSE CAST(date_trunc('quarter', {as_of}) AS DATE) END")


def _json_zone(zone: str) -> str:
    return f"""
  SELECT submission_id, '{zone}' AS zone, unnest(CAST(json_extract(payload, '$.{zone}') AS JSON[])) AS e
  FROM dated
  WHERE reason IS NULL AND channel = 'json' AND json_type(payload, '$.{zone}') = 'ARRAY'"""


# Distinct submissions with their reject reason, event day and play mode.
SUBMISSIONS_CTE = f"""
subs AS (
  SELECT DISTINCT submission_id, channel, payload, source_raw, time_raw, received_at FROM deck_submissions
),
checked AS (
  SELECT *,
    CASE WHEN channel = 'file' AND strlen(payload) > 3072 THEN 'too_large'
         WHEN channel = 'text' AND strlen(payload) > 8192 THEN 'too_large'
         WHEN channel = 'json' AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END, '') <> 'OBJECT'
           THEN 'bad_json'
    END AS reason
  FROM subs
),
dated AS (
  SELECT *, {_day_sql('time_raw', 'received_at')} AS day,
    {_source_sql('source_raw')} AS source
  FROM checked
)"""

# One row per card entry of every accepted deck: (submission_id, zone, card_id).
ENTRIES_CTE = SUBMISSIONS_CTE + f""",
text_lines AS (
  SELECT submission_id, unnest(string_split(payload, chr(10))) AS line,
         generate_subscripts(string_split(payload, chr(10)), 1) AS pos
  FROM dated WHERE reason IS NULL AND channel IN ('file', 'text')
),
text_tokens AS (
  SELECT submission_id, pos, trim(line, {_WS}) AS tok
  FROM text_lines WHERE NOT (line = '' OR line = chr(13) OR starts_with(line, '#'))
),
text_marked AS (
  SELECT submission_id, pos, tok,
         CASE tok WHEN '#main' THEN 'main' WHEN '#extra' THEN 'ex' WHEN '!side' THEN 'side' END AS marker
  FROM text_tokens
),
text_zoned AS (
  SELECT submission_id, pos, tok, marker,
         coalesce(last_value(marker IGNORE NULLS) OVER (PARTITION BY submission_id ORDER BY pos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'main') AS zone
  FROM text_marked
),
json_elements AS ({_json_zone('main')}
  UNION ALL {_json_zone('ex')}
  UNION ALL {_json_zone('side')}
),
entries AS (
  SELECT submission_id, zone, {_leading_int('tok')} AS card_id FROM text_zoned WHERE marker IS NULL
  UNION ALL
  SELECT submission_id, zone, {_json_element('e')} AS card_id FROM json_elements
)"""

# Daily card usage from raw submissions.
DAILY_CARD_USAGE_CTE = ENTRIES_CTE + """,
deck_ex AS (
  SELECT submission_id, count(*) FILTER (WHERE zone = 'ex') AS n_ex FROM entries GROUP BY submission_id
),
categorized AS (
  SELECT e.submission_id, e.card_id,
    CASE WHEN e.zone = 'side' THEN 'side'
         WHEN e.zone = 'ex' THEN 'ex'
         WHEN (coalesce(c.type, 0) & 8396864) <> 0 THEN CASE WHEN x.n_ex = 0 THEN 'ex' END
         WHEN (coalesce(c.type, 0) & 1) <> 0 THEN 'monster'
         WHEN (coalesce(c.type, 0) & 2) <> 0 THEN 'spell'
         WHEN (coalesce(c.type, 0) & 4) <> 0 THEN 'trap'
         ELSE 'unknown' END AS category
  FROM entries e LEFT JOIN card_datas c ON c.id = e.card_id JOIN deck_ex x USING (submission_id)
),
per_deck AS (
  SELECT submission_id, category, card_id, count(*) AS copies
  FROM categorized WHERE category IS NOT NULL GROUP BY ALL
),
folded AS (
  SELECT p.*, CASE WHEN coalesce(c.alias, 0) > 0 AND abs(c.alias - p.card_id) < 40 THEN c.alias
                   ELSE p.card_id END AS canon
  FROM per_deck p LEFT JOIN card_datas c ON c.id = p.card_id
),
daily AS (
  SELECT canon AS card_id, category, d.day, d.source,
         CAST(count(*) AS BIGINT) AS frequency, CAST(sum(copies) AS BIGINT) AS numbers,
         CAST(count(*) FILTER (WHERE copies = 1) AS BIGINT) AS put_one,
         CAST(count(*) FILTER (WHERE copies = 2) AS BIGINT) AS put_two,
         CAST(count(*) FILTER (WHERE copies = 3) AS BIGINT) AS put_three
  FROM folded JOIN dated d USING (submission_id)
  GROUP BY ALL
)"""

DAILY_CARD_USAGE = "WITH " + DAILY_CARD_USAGE_CTE + "\nSELECT * FROM daily"

DAILY_DECK_COUNTS = "WITH " + SUBMISSIONS_CTE + """
SELECT day, source, CAST(count(*) AS BIGINT) AS deck_count FROM dated WHERE reason IS NULL GROUP BY ALL"""

ADMIT_SUBMISSIONS = """
SELECT DISTINCT submission_id, channel, CAST(strlen(payload) AS BIGINT) AS size,
  NOT ((channel = 'file' AND strlen(payload) > 3072) OR (channel = 'text' AND strlen(payload) > 8192)) AS accepted,
  CASE WHEN (channel = 'file' AND strlen(payload) > 3072) OR (channel = 'text' AND strlen(payload) > 8192)
       THEN 'too_large' END AS reason
FROM deck_submissions"""

RESOLVE_EVENT_DAY = "WITH " + SUBMISSIONS_CTE + "\nSELECT submission_id, day FROM dated"

_ROLLUP_MEASURES = """CAST(sum(frequency) AS BIGINT) AS frequency, CAST(sum(numbers) AS BIGINT) AS numbers,
  CAST(sum(put_one) AS BIGINT) AS put_one, CAST(sum(put_two) AS BIGINT) AS put_two,
  CAST(sum(put_three) AS BIGINT) AS put_three"""

TRAILING_CARD_USAGE = "WITH " + DAILY_CARD_USAGE_CTE + f"""
SELECT {AS_OF} AS as_of, p.period, p.n AS period_days, card_id, category, source, {_ROLLUP_MEASURES}
FROM daily, (VALUES ('week', 7), ('halfmonth', 15), ('month', 30)) p(period, n)
WHERE day > {AS_OF} - p.n AND day <= {AS_OF}
GROUP BY ALL"""

SEASON_CARD_USAGE = "WITH " + DAILY_CARD_USAGE_CTE + f"""
SELECT {AS_OF} AS as_of, 'season' AS period, 0 AS period_days, card_id, category, source, {_ROLLUP_MEASURES}
FROM daily WHERE day > {SEASON_START} AND day <= {AS_OF}
GROUP BY ALL"""

RANGE_CARD_USAGE = "WITH " + DAILY_CARD_USAGE_CTE + f"""
SELECT card_id, category, source, {_ROLLUP_MEASURES}
FROM daily WHERE day > DATE '2024-02-28' AND day <= DATE '2024-03-31'
GROUP BY ALL"""

TOP_CARDS = "WITH " + DAILY_CARD_USAGE_CTE + f""",
cells AS (
  SELECT p.period, card_id, category, source, {_ROLLUP_MEASURES}
  FROM daily, (VALUES ('day', {AS_OF} - 1), ('week', {AS_OF} - 7), ('halfmonth', {AS_OF} - 15),
                      ('month', {AS_OF} - 30), ('season', {SEASON_START})) p(period, lo)
  WHERE day > p.lo AND day <= {AS_OF}
    AND source IN ('athletic', 'entertainment') AND category IN ('monster', 'spell', 'trap', 'side', 'ex')
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY period, source, category
                                    ORDER BY frequency DESC, numbers DESC, card_id) AS INT) AS rank
  FROM cells
)
SELECT {AS_OF} AS as_of, period, source, category, rank, card_id, frequency, numbers, put_one, put_two, put_three
FROM ranked WHERE rank <= 50"""

PERIOD_DECK_COUNTS = "WITH " + SUBMISSIONS_CTE + f""",
counts AS (SELECT day, source, count(*) AS n FROM dated WHERE reason IS NULL GROUP BY ALL)
SELECT {AS_OF} AS as_of, p.period, p.days AS period_days, source, CAST(sum(n) AS BIGINT) AS deck_count
FROM counts, (VALUES ('day', 1, {AS_OF} - 1), ('week', 7, {AS_OF} - 7), ('halfmonth', 15, {AS_OF} - 15),
                     ('month', 30, {AS_OF} - 30), ('season', 0, {SEASON_START})) p(period, days, lo)
WHERE day > p.lo AND day <= {AS_OF}
GROUP BY ALL"""

CANONICAL_CARD_IDS = """
SELECT id AS card_id,
  CASE WHEN coalesce(alias, 0) > 0 AND abs(alias - id) < 40 THEN alias ELSE id END AS canonical_id
FROM card_datas"""

CARD_DIMENSION = """
SELECT d.id AS card_id, d.ot, d.alias, d.setcode, d.type, d.atk, d.def, d.level, d.race, d.attribute,
       d.category AS effect_category, t.name, t.description
FROM card_datas d JOIN (SELECT DISTINCT locale, id, name, description FROM card_texts WHERE locale = 'zh-CN') t
  ON t.id = d.id"""

CARD_LEVEL_SCALES = """
SELECT id AS card_id, level & 255 AS level_value, (level >> 16) & 255 AS left_scale, level >> 24 AS right_scale
FROM card_datas"""

NORMALIZE_DIMENSIONS = """
SELECT request_id,
  CASE source_raw WHEN 'athletic' THEN 'athletic' WHEN 'entertain' THEN 'entertainment'
       WHEN 'entertainment' THEN 'entertainment' WHEN 'handWritten' THEN 'handwritten'
       WHEN 'handwritten' THEN 'handwritten' ELSE 'unknown' END AS source,
  CASE WHEN category_raw IN ('monster', 'spell', 'trap', 'side', 'ex') THEN category_raw ELSE 'unknown' END AS category,
  CASE WHEN period_raw IN ('day', 'week', 'halfmonth', 'month', 'season') THEN period_raw ELSE 'day' END AS period,
  CASE period_raw WHEN 'week' THEN 7 WHEN 'halfmonth' THEN 15 WHEN 'month' THEN 30 WHEN 'season' THEN 0
       ELSE 1 END AS period_days
FROM usage_requests"""

def _requests_cte(kind: str) -> str:
    return f"""
reqs AS (
  SELECT request_id, card_raw, source_raw, category_raw,
         {_day_sql('time_raw', 'requested_at')} AS as_of,
         {_period_sql('period_raw')} AS period, {_source_sql('source_raw')} AS source,
         {_category_sql('category_raw')} AS category
  FROM usage_requests WHERE kind = '{kind}'
),
windows AS (
  SELECT DISTINCT as_of, period, {_lower_bound_sql('as_of', 'period')} AS lo FROM reqs
)"""


CARD_USAGE_LOOKUP = "WITH " + DAILY_CARD_USAGE_CTE + "," + _requests_cte("card") + f""",
cards AS (
  SELECT *, TRY_CAST(regexp_replace(card_raw, '[^0-9]', '', 'g') AS BIGINT) AS card_id FROM reqs
  WHERE regexp_replace(coalesce(card_raw, ''), '[^0-9]', '', 'g') <> ''
),
cells AS (SELECT DISTINCT as_of, period, source, category FROM cards),
usage AS (
  SELECT c.as_of, c.period, c.source, c.category, d.card_id, {_ROLLUP_MEASURES}
  FROM cells c JOIN windows w USING (as_of, period)
  JOIN daily d ON d.source = c.source AND d.category = c.category AND d.day > w.lo AND d.day <= c.as_of
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY as_of, period, source, category
                                    ORDER BY frequency DESC, numbers DESC, card_id) AS INT) AS rank
  FROM usage
)
SELECT r.request_id, r.card_id, r.as_of, r.period, r.source, r.category, k.rank,
       coalesce(k.frequency, 0) AS frequency, coalesce(k.numbers, 0) AS numbers,
       coalesce(k.put_one, 0) AS put_one, coalesce(k.put_two, 0) AS put_two, coalesce(k.put_three, 0) AS put_three
FROM cards r LEFT JOIN ranked k USING (as_of, period, source, category, card_id)
WHERE r.card_id IS NOT NULL"""

LEADERBOARD_SLICE = "WITH " + DAILY_CARD_USAGE_CTE + "," + _requests_cte("slice") + f""",
picks AS (
  SELECT r.request_id, r.as_of, r.period, s.source, c.category
  FROM reqs r, (VALUES ('athletic'), ('entertainment')) s(source), (VALUES ('monster'), ('spell'), ('trap'),
       ('side'), ('ex')) c(category)
  WHERE CASE WHEN r.source_raw IS NULL OR r.source_raw = '' THEN TRUE
             WHEN r.source NOT IN ('athletic', 'entertainment') THEN FALSE
             WHEN r.category_raw IS NULL OR r.category_raw = '' THEN s.source = r.source
             ELSE s.source = r.source AND c.category = r.category END
),
usage AS (
  SELECT w.as_of, w.period, d.source, d.category, d.card_id, {_ROLLUP_MEASURES}
  FROM windows w JOIN daily d ON d.day > w.lo AND d.day <= w.as_of
  WHERE d.source IN ('athletic', 'entertainment') AND d.category IN ('monster', 'spell', 'trap', 'side', 'ex')
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY as_of, period, source, category
                                    ORDER BY frequency DESC, numbers DESC, card_id) AS INT) AS rank
  FROM usage
)
SELECT p.request_id, p.as_of, p.period, p.source, p.category, k.rank, k.card_id, k.frequency, k.numbers,
       k.put_one, k.put_two, k.put_three
FROM picks p JOIN ranked k USING (as_of, period, source, category)
WHERE k.rank <= 50"""

DECK_COUNT_LOOKUP = "WITH " + SUBMISSIONS_CTE + "," + _requests_cte("count") + """,
counts AS (SELECT day, source, count(*) AS n FROM dated WHERE reason IS NULL GROUP BY ALL),
named AS (
  SELECT request_id, as_of, period,
         CASE WHEN source_raw IS NULL OR source_raw = '' THEN 'all' ELSE source END AS source
  FROM reqs
)
SELECT q.request_id, q.as_of, q.period, q.source,
       CAST(coalesce((SELECT sum(c.n) FROM counts c, windows w
                      WHERE w.as_of = q.as_of AND w.period = q.period AND c.day > w.lo AND c.day <= q.as_of
                        AND (q.source = 'all' OR c.source = q.source)), 0) AS BIGINT) AS deck_count
FROM named q"""


# Entries after the extra-deck split: a main-list extra-deck card moves to ex when the
# deck's ex list is empty.
SPLIT_ENTRIES_CTE = ENTRIES_CTE + """,
deck_ex AS (
  SELECT submission_id, count(*) FILTER (WHERE zone = 'ex') AS n_ex FROM entries GROUP BY submission_id
),
split_entries AS (
  SELECT e.submission_id, e.card_id, c.type,
         CASE WHEN e.zone = 'main' AND x.n_ex = 0 AND (coalesce(c.type, 0) & 8396864) <> 0 THEN 'ex'
              ELSE e.zone END AS zone
  FROM entries e JOIN deck_ex x USING (submission_id) LEFT JOIN card_datas c ON c.id = e.card_id
)"""

ZONE_CARD_COPIES = "WITH " + SPLIT_ENTRIES_CTE + """
SELECT submission_id AS deck_id, zone, card_id, CAST(count(*) AS BIGINT) AS copies
FROM split_entries GROUP BY ALL"""

_CLASSIFIED = """
classified AS (
  SELECT submission_id AS deck_id,
    CASE WHEN zone = 'side' THEN 'side' WHEN zone = 'ex' THEN 'ex'
         WHEN (coalesce(type, 0) & 8396864) <> 0 THEN NULL
         WHEN (coalesce(type, 0) & 1) <> 0 THEN 'monster'
         WHEN (coalesce(type, 0) & 2) <> 0 THEN 'spell'
         WHEN (coalesce(type, 0) & 4) <> 0 THEN 'trap'
         ELSE 'unknown' END AS category, card_id
  FROM split_entries
)"""

CLASSIFY_CARDS = "WITH " + SPLIT_ENTRIES_CTE + "," + _CLASSIFIED + """
SELECT deck_id, category, card_id, CAST(count(*) AS BIGINT) AS copies
FROM classified WHERE category IS NOT NULL GROUP BY ALL"""

USAGE_VECTOR = "WITH " + SPLIT_ENTRIES_CTE + "," + _CLASSIFIED + """
SELECT deck_id, category, card_id, CAST(1 AS BIGINT) AS frequency, CAST(count(*) AS BIGINT) AS numbers,
       CAST(count(*) = 1 AS BIGINT) AS put_one, CAST(count(*) = 2 AS BIGINT) AS put_two,
       CAST(count(*) = 3 AS BIGINT) AS put_three
FROM classified WHERE category IS NOT NULL GROUP BY deck_id, category, card_id"""

DECK_CARD_COPIES = "WITH " + ENTRIES_CTE + """
SELECT submission_id AS deck_id, card_id, CAST(count(*) AS BIGINT) AS copies FROM entries GROUP BY ALL"""

_WHOLE_DECK_CTE = ENTRIES_CTE + """,
copies AS (SELECT submission_id, card_id, count(*) AS n FROM entries GROUP BY ALL),
whole AS (
  SELECT d.day, CASE WHEN coalesce(c.alias, 0) > 0 AND abs(c.alias - p.card_id) < 40 THEN c.alias
                     ELSE p.card_id END AS card_id,
         CAST(count(*) AS BIGINT) AS frequency, CAST(sum(n) AS BIGINT) AS numbers,
         CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS put_one,
         CAST(count(*) FILTER (WHERE n = 2) AS BIGINT) AS put_two,
         CAST(count(*) FILTER (WHERE n >= 3) AS BIGINT) AS put_three
  FROM copies p JOIN dated d USING (submission_id) LEFT JOIN card_datas c ON c.id = p.card_id
  GROUP BY ALL
)"""

WHOLE_DECK_USAGE = "WITH " + _WHOLE_DECK_CTE + "\nSELECT * FROM whole"

_CALENDAR_CTE = _WHOLE_DECK_CTE + """,
labelled AS (
  SELECT w.*, p.grain, p.label, p.period_end
  FROM whole w, LATERAL (
    SELECT 'day' AS grain, 'Day_' || year(w.day) || '_' || month(w.day) || '_' || day(w.day) AS label,
           w.day AS period_end
    UNION ALL
    SELECT 'week', 'Week_' || strftime(w.day + CAST(6 - dayofweek(w.day) AS INTEGER), '%Y') || '_' ||
           strftime(w.day + CAST(6 - dayofweek(w.day) AS INTEGER), '%U'), w.day + CAST(6 - dayofweek(w.day) AS INTEGER)
    UNION ALL
    SELECT 'month', 'Month_' || year(w.day) || '_' || month(w.day), last_day(w.day)
    UNION ALL
    SELECT 'season', 'Season_' || year(w.day) || '_' || quarter(w.day),
           CAST(date_trunc('quarter', w.day) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
  ) p
),
calendar AS (
  SELECT grain, label, period_end, card_id, """ + _ROLLUP_MEASURES + """
  FROM labelled GROUP BY ALL
)"""

CALENDAR_CARD_USAGE = "WITH " + _CALENDAR_CTE + "\nSELECT * FROM calendar"

TOP_CARDS_OVERALL = "WITH " + _CALENDAR_CTE + """
SELECT label, CAST(rank AS INT) AS rank, card_id, frequency, numbers, put_one, put_two, put_three FROM (
  SELECT *, row_number() OVER (ORDER BY frequency DESC, numbers DESC, card_id) AS rank
  FROM calendar WHERE label = 'Month_2024_4'
) WHERE rank <= 50"""

CALENDAR_LABELS = "WITH " + SUBMISSIONS_CTE + """,
days AS (SELECT DISTINCT day FROM dated WHERE reason IS NULL)
SELECT day, 'Day_' || year(day) || '_' || month(day) || '_' || day(day) AS day_label,
  'Week_' || strftime(day + CAST(6 - dayofweek(day) AS INTEGER), '%Y') || '_' || strftime(day + CAST(6 - dayofweek(day) AS INTEGER), '%U')
    AS week_label,
  day + CAST(6 - dayofweek(day) AS INTEGER) AS week_end,
  'Month_' || year(day) || '_' || month(day) AS month_label,
  'Season_' || year(day) || '_' || quarter(day) AS season_label,
  dayofweek(day) = 6 AS is_week_end, day = last_day(day) AS is_month_end,
  day = CAST(date_trunc('quarter', day) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS is_season_end,
  strftime(day, '%Y-%m-%d') AS day_caption, strftime(day, '%Y') || '-' || strftime(day, '%U') AS week_caption
FROM days"""

ENRICH_LEADERBOARD = TOP_CARDS.replace("\nSELECT " + AS_OF + " AS as_of, period", "\n, top AS (SELECT " + AS_OF + " AS as_of, period", 1).replace(
    "FROM ranked WHERE rank <= 50", """FROM ranked WHERE rank <= 50)
SELECT t.*, CASE WHEN c.id IS NULL THEN '神秘卡片' || t.card_id ELSE n.name END AS name,
  CASE WHEN c.id IS NULL THEN 0 ELSE c.type END AS type, CASE WHEN c.id IS NULL THEN 0 ELSE c.atk END AS atk,
  CASE WHEN c.id IS NULL THEN 0 ELSE c.level END AS level, CASE WHEN c.id IS NULL THEN 0 ELSE c.race END AS race,
  CASE WHEN c.id IS NULL THEN 0 ELSE c.attribute END AS attribute, CASE WHEN c.id IS NULL THEN 0 ELSE c.def END AS def
FROM top t LEFT JOIN card_datas c ON c.id = t.card_id
LEFT JOIN (SELECT DISTINCT id, name FROM card_texts WHERE locale = 'zh-CN') n ON n.id = t.card_id""")

_ARCHETYPE_CTE = """
lines AS (SELECT DISTINCT resource, line_no, trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS line
          FROM string_resource_lines),
entries AS (
  SELECT resource, line_no,
         regexp_extract(line, '^!setname\\s+0x([0-9a-f]+)\\s(.*)$', 1) AS hex,
         regexp_extract(line, '^!setname\\s+0x([0-9a-f]+)\\s(.*)$', 2) AS rest
  FROM lines WHERE NOT starts_with(line, '#') AND regexp_full_match(line, '!setname\\s+0x[0-9a-f]+\\s.*')
),
parsed AS (
  SELECT resource, line_no,
         CAST(row_number() OVER (PARTITION BY resource ORDER BY line_no) - 1 AS INT) AS position,
         TRY_CAST(('0x' || hex) AS BIGINT) AS code,
         trim(CASE WHEN strpos(rest, chr(9)) > 0 THEN substr(rest, 1, strpos(rest, chr(9)) - 1) ELSE rest END,
              chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS name,
         CASE WHEN strpos(rest, chr(9)) > 0
              THEN trim(substr(rest, strpos(rest, chr(9)) + 1), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')
              ELSE '' END AS origin_name
  FROM entries
),
primary_entries AS (SELECT position, code, name, origin_name FROM parsed WHERE resource = 'strings.conf'),
slots AS (
  SELECT id AS card_id, ((CAST(setcode AS UBIGINT) >> (16 * k)) & 65535) AS slot
  FROM card_datas, range(4) t(k) WHERE setcode IS NOT NULL
),
members AS (
  SELECT DISTINCT e.position, e.code, s.card_id FROM primary_entries e JOIN slots s
    ON (e.code <= 4095 AND (s.slot & 4095) = e.code) OR (e.code > 4095 AND s.slot = e.code)
)"""

SCAN_ARCHETYPES = "WITH " + _ARCHETYPE_CTE + "\nSELECT resource, position, line_no, code, name, origin_name FROM parsed"

ARCHETYPE_MEMBERS = "WITH " + _ARCHETYPE_CTE + "\nSELECT position, code, card_id FROM members"

CARD_TYPE_FLAGS = "SELECT id AS card_id, " + ", ".join(
    f"coalesce((type & {1 << bit}) <> 0, false) AS is_{name}" for name, bit in [
        ("monster", 0), ("spell", 1), ("trap", 2), ("normal", 4), ("effect", 5), ("fusion", 6), ("ritual", 7),
        ("trapmonster", 8), ("spirit", 9), ("union", 10), ("dual", 11), ("tuner", 12), ("synchro", 13),
        ("token", 14), ("quickplay", 16), ("continuous", 17), ("equip", 18), ("field", 19), ("counter", 20),
        ("flip", 21), ("toon", 22), ("xyz", 23), ("pendulum", 24)]) + \
    ", coalesce((type & 8396864) <> 0, false) AS is_ex FROM card_datas"

_LOWERED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

_NAME_MATCHES_CTE = f"""
dimension AS ({CARD_DIMENSION}),
matches AS (
  SELECT t.term_id, t.target, c.card_id, c.alias, c.name FROM search_terms t JOIN dimension c
    ON contains({_LOWERED.format('c.name')}, {_LOWERED.format('t.term')})
)"""

RESOLVE_CARD_NAMES = "WITH " + _NAME_MATCHES_CTE + """,
exact AS (SELECT t.term_id, min(c.card_id) AS id, count(*) AS n FROM search_terms t JOIN dimension c ON c.name = t.term AND c.alias = 0 GROUP BY 1),
part AS (SELECT term_id, min(card_id) AS id, count(*) AS n FROM matches WHERE alias = 0 GROUP BY 1)
SELECT t.term_id, t.term, coalesce(e.id, p.id) AS card_id,
       CASE WHEN e.id IS NOT NULL THEN 'exact' WHEN p.id IS NOT NULL THEN 'contains' END AS match_kind,
       CAST(coalesce(e.n, p.n, 0) AS BIGINT) AS match_count
FROM search_terms t LEFT JOIN exact e USING (term_id) LEFT JOIN part p USING (term_id) WHERE t.target = 'card'"""

ARCHETYPE_BY_PATTERN = "WITH " + _NAME_MATCHES_CTE + "\nSELECT term_id, card_id FROM matches WHERE target = 'archetype'"

RESOLVE_ARCHETYPES = "WITH " + _ARCHETYPE_CTE + "," + _NAME_MATCHES_CTE + """,
entry AS (
  SELECT t.term_id, min(e.position) AS position FROM search_terms t JOIN primary_entries e
    ON t.term IN (e.name, e.origin_name, CAST(e.code AS VARCHAR)) GROUP BY 1
),
member_counts AS (SELECT position, count(*) AS n FROM members GROUP BY 1),
pattern AS (SELECT term_id, count(*) AS n FROM matches GROUP BY 1)
SELECT t.term_id, t.term, CASE WHEN e.position IS NOT NULL THEN 'entry' WHEN p.n IS NOT NULL THEN 'pattern' END AS match_kind,
       e.position, x.code, CAST(CASE WHEN e.position IS NOT NULL THEN coalesce(m.n, 0) ELSE coalesce(p.n, 0) END AS BIGINT) AS member_count
FROM search_terms t LEFT JOIN entry e USING (term_id) LEFT JOIN primary_entries x USING (position)
  LEFT JOIN member_counts m USING (position) LEFT JOIN pattern p ON p.term_id = t.term_id WHERE t.target = 'archetype'"""

CARDS_PLAYED_TOGETHER = "WITH " + ENTRIES_CTE + """,
held AS (
  SELECT DISTINCT e.submission_id, CASE WHEN coalesce(c.alias, 0) > 0 AND abs(c.alias - c.id) < 40 THEN c.alias ELSE c.id END AS card_id
  FROM entries e JOIN card_datas c ON c.id = e.card_id WHERE e.zone IN ('main', 'ex')
),
played AS (SELECT card_id, count(*) AS n FROM held GROUP BY 1),
pairs AS (
  SELECT a.card_id, b.card_id AS partner_id, count(*) AS decks_together
  FROM held a JOIN held b ON a.submission_id = b.submission_id AND a.card_id <> b.card_id GROUP BY 1, 2
),
measured AS (
  SELECT p.*, a.n AS card_decks, decks_together / (a.n + b.n - decks_together) AS similarity
  FROM pairs p JOIN played a USING (card_id) JOIN played b ON b.card_id = p.partner_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY card_id ORDER BY similarity DESC, decks_together DESC, partner_id) AS INT) AS rank FROM measured
)
SELECT * FROM ranked WHERE rank <= 10"""

# Query name -> reference SQL.
BY_QUERY = {
    "daily_card_usage": DAILY_CARD_USAGE,
    "daily_deck_counts": DAILY_DECK_COUNTS,
    "admit_submissions": ADMIT_SUBMISSIONS,
    "resolve_event_day": RESOLVE_EVENT_DAY,
    "trailing_card_usage": TRAILING_CARD_USAGE,
    "season_card_usage": SEASON_CARD_USAGE,
    "range_card_usage": RANGE_CARD_USAGE,
    "top_cards": TOP_CARDS,
    "period_deck_counts": PERIOD_DECK_COUNTS,
    "canonical_card_ids": CANONICAL_CARD_IDS,
    "normalize_dimensions": NORMALIZE_DIMENSIONS,
    "card_usage_lookup": CARD_USAGE_LOOKUP,
    "leaderboard_slice": LEADERBOARD_SLICE,
    "deck_count_lookup": DECK_COUNT_LOOKUP,
    "zone_card_copies": ZONE_CARD_COPIES,
    "classify_cards": CLASSIFY_CARDS,
    "usage_vector": USAGE_VECTOR,
    "deck_card_copies": DECK_CARD_COPIES,
    "whole_deck_usage": WHOLE_DECK_USAGE,
    "calendar_card_usage": CALENDAR_CARD_USAGE,
    "top_cards_overall": TOP_CARDS_OVERALL,
    "calendar_labels": CALENDAR_LABELS,
    "enrich_leaderboard": ENRICH_LEADERBOARD,
    "scan_archetypes": SCAN_ARCHETYPES,
    "archetype_members": ARCHETYPE_MEMBERS,
    "resolve_card_names": RESOLVE_CARD_NAMES,
    "archetype_by_pattern": ARCHETYPE_BY_PATTERN,
    "resolve_archetypes": RESOLVE_ARCHETYPES,
    "cards_played_together": CARDS_PLAYED_TOGETHER,
}
