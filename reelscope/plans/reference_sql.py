"""Reference SQL (DuckDB dialect) stating what many jobs return, used to test them.

Each statement reads the input tables registered as views under their names. Shared steps are
common table expressions: classified scoring records, fact rows, the current metadata snapshot,
current results and label matches. The run instant of the star tables is the fixed test instant
2024-10-02 21:30:00 UTC (local date 2024-10-03).
"""

from __future__ import annotations

from reelscope import rubric

RUN_INSTANT = "TIMESTAMPTZ '2024-10-02 21:30:00+00'"
RUN_DATE = "DATE '2024-10-03'"

# File-name id of a path column: stem without the last extension, one leading 'Copy of ' removed.
def _video_id(path: str) -> str:
    stem = (
        f"regexp_replace(regexp_replace(regexp_replace({path}, '^.*/', ''), '\\.[^.]*$', ''), '^Copy of ', '')"
    )
    return f"CASE WHEN regexp_full_match({stem}, '[+-]?[0-9]+') THEN TRY_CAST({stem} AS BIGINT) END"


def _lenient(field: str) -> str:
    path = f"'$.{field}'"
    s = f"json_extract_string(j, {path})"
    t = f"json_type(j, {path})"
    return (
        f"CASE WHEN {t} = 'VARCHAR' THEN (CASE WHEN lower({s}) = 'true' THEN 1 WHEN lower({s}) = 'false' THEN 0 "
        f"WHEN regexp_full_match({s}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(regexp_extract({s}, '[+-]?[0-9]+') AS BIGINT) END) "
        f"WHEN {t} = 'BOOLEAN' THEN (CASE WHEN {s} = 'true' THEN 1 ELSE 0 END) "
        f"WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS BIGINT) "
        f"WHEN {t} = 'DOUBLE' THEN TRY_CAST(trunc(CAST({s} AS DOUBLE)) AS BIGINT) END"
    )


def _text(field: str) -> str:
    path = f"'$.{field}'"
    t = f"json_type(j, {path})"
    return (
        f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN 'N/A' WHEN {t} = 'VARCHAR' "
        f"THEN json_extract_string(j, {path}) ELSE CAST(json_extract(j, {path}) AS VARCHAR) END"
    )


_FIELD_EXPRS = ",\n  ".join(
    f"CASE WHEN ok THEN {_text(f) if f == rubric.TEXT_FIELD else _lenient(f)} END AS {f}" for f in rubric.FIELDS
)
_FIELDS = ", ".join(rubric.FIELDS)
_NUMERIC = list(rubric.NUMERIC_FIELDS)

# Every distinct scoring record with its file-name id, validity, status and typed fields.
RECORDS_CTE = f"""
rec0 AS (SELECT DISTINCT ON (response_id) * FROM model_responses ORDER BY response_id),
rec1 AS (
  SELECT *, {_video_id('path')} AS video_id,
    coalesce(raw_response IS NOT NULL AND json_valid(raw_response), false) AS parses
  FROM rec0),
rec2 AS (
  SELECT *, CASE WHEN parses THEN raw_response ELSE '{{}}' END AS j0 FROM rec1),
rec3 AS (
  SELECT *, parses AND json_type(j0) = 'OBJECT'
      AND len(json_keys(j0)) = len(list_distinct(json_keys(j0)))
      AND NOT regexp_matches(j0, '[:,\\[]\\s*-?(NaN|Infinity)') AS ok FROM rec2),
rec4 AS (SELECT *, CASE WHEN ok THEN raw_response ELSE '{{}}' END AS j FROM rec3),
records AS (
  SELECT response_id, path, scored_at, attempts, error, raw_response, video_id, ok, j,
    CASE WHEN video_id IS NULL THEN 'bad_id' WHEN raw_response IS NULL THEN 'scorer_error'
         WHEN NOT ok THEN 'bad_json' ELSE 'accepted' END AS status,
  {_FIELD_EXPRS}
  FROM rec4),
accepted AS (SELECT * FROM records WHERE status = 'accepted')"""

LANGS_CTE = """
langs AS (SELECT CAST(row_number() OVER (ORDER BY lang ASC NULLS FIRST) AS BIGINT) AS lang_id, lang
          FROM (SELECT DISTINCT lang FROM video_metadata))"""

FACT_CTE = f"""{RECORDS_CTE},{LANGS_CTE},
fact AS (
  SELECT a.video_id, m.user_id, l.lang_id, m.createTimeISO, m.duration, m.video_likes, m.video_shares,
         m.video_plays, m.video_bookmarks, m.video_comments, {', '.join('a.' + f for f in rubric.FIELDS)}
  FROM video_metadata m JOIN accepted a ON CAST(m.id AS BIGINT) = a.video_id JOIN langs l ON m.lang = l.lang)"""

SNAPSHOT_CTE = """
snapshot AS (SELECT * EXCLUDE (_rn), CAST(id AS BIGINT) AS video_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) AS _rn FROM video_metadata) WHERE _rn = 1)"""

CURRENT_CTE = f"""{RECORDS_CTE},
current AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT video_id, {_FIELDS}, scored_at,
         row_number() OVER (PARTITION BY video_id ORDER BY scored_at DESC, response_id DESC) AS _rn
  FROM accepted) WHERE _rn = 1)"""

MATCHES_CTE = """
h AS (SELECT DISTINCT video_id, lower(trim(metric, ' \t\n\r')) AS metric, label, rater_id, labeled_at FROM human_labels),
p AS (SELECT DISTINCT * FROM run_log),
matches AS (
  SELECT p.config_id, p.video_id, p.metric, p.predicted, h.label, h.rater_id, h.labeled_at
  FROM p JOIN h ON p.video_id = h.video_id AND p.metric = h.metric
  WHERE p.predicted IS NOT NULL AND h.label IS NOT NULL)"""


def _batch(path: str = "path") -> str:
    return f"split_part(substr({path}, 7), '/', 1)"


LIST_BATCHES = f"""
SELECT batch, CAST(row_number() OVER (ORDER BY batch DESC) AS BIGINT) AS rank FROM (
  SELECT DISTINCT {_batch()} AS batch FROM media_manifest
  WHERE starts_with(path, 'clips/') AND strpos(substr(path, 7), '/') > 0)"""

SCAN_MEDIA = """
SELECT path, size_bytes, modified_at FROM media_manifest
WHERE starts_with(path, 'clips/') AND ends_with(lower(path), '.mp4')"""

LATEST_BATCH_MEDIA = f"""
WITH b AS (SELECT max({_batch()}) AS batch FROM media_manifest
           WHERE starts_with(path, 'clips/') AND strpos(substr(path, 7), '/') > 0)
SELECT b.batch, m.path FROM media_manifest m, b
WHERE starts_with(m.path, 'clips/' || b.batch || '/') AND ends_with(lower(m.path), '.mp4')"""

SCAN_METADATA = "SELECT *, CAST(id AS BIGINT) AS video_id FROM video_metadata"

WITH_VIDEO_ID = f"SELECT path, {_video_id('path')} AS video_id FROM media_manifest"

PARSE_RESPONSES = f"""
WITH {RECORDS_CTE}
SELECT response_id, ok AS is_valid, CASE WHEN ok THEN list_sort(json_keys(j)) END AS keys FROM records"""

NORMALIZE_ANALYSIS = f"WITH {RECORDS_CTE}\nSELECT response_id, {_FIELDS} FROM records WHERE ok"

COERCE_RATINGS = f"""
WITH {RECORDS_CTE}
SELECT response_id, field, value FROM (
  {' UNION ALL '.join(f"SELECT response_id, '{f}' AS field, {f} AS value FROM records WHERE ok" for f in _NUMERIC)})"""

SPLIT_RESULTS = f"WITH {RECORDS_CTE}\nSELECT response_id, path, video_id, status, error FROM records"

INGEST_SAVED_RESPONSES = f"WITH {RECORDS_CTE}\nSELECT video_id, {_FIELDS} FROM accepted"

WITH_AUDIT_COLUMNS = f"SELECT position, field, {RUN_INSTANT} AS created_at, {RUN_DATE} AS analysis_date FROM rubric_fields"

DIM_LANG = f"WITH {LANGS_CTE}\nSELECT lang_id, lang, {RUN_INSTANT} AS created_at FROM langs"

DIM_USER = f"""
SELECT DISTINCT user_id, "user", user_nickname, user_signature, user_followers, user_videos,
       {RUN_INSTANT} AS created_at FROM video_metadata"""

DIM_VIDEO = f"""
WITH {RECORDS_CTE}
SELECT a.video_id, m.text, m.gcs_path, {RUN_INSTANT} AS created_at
FROM video_metadata m JOIN accepted a ON CAST(m.id AS BIGINT) = a.video_id"""

FACT_VIDEO_ANALYTICS = f"WITH {FACT_CTE}\nSELECT *, {RUN_DATE} AS analysis_date, {RUN_INSTANT} AS created_at FROM fact"

REPLAY_SCORING_RUN = f"""
WITH b AS (SELECT max({_batch()}) AS batch FROM media_manifest
           WHERE starts_with(path, 'clips/') AND strpos(substr(path, 7), '/') > 0),
videos AS (SELECT m.path FROM media_manifest m, b
           WHERE starts_with(m.path, 'clips/' || b.batch || '/') AND ends_with(lower(m.path), '.mp4')),
latest AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.path ORDER BY r.scored_at DESC, r.response_id DESC) AS _rn
  FROM model_responses r JOIN videos v ON r.path = v.path) WHERE _rn = 1),
{RECORDS_CTE.replace('FROM model_responses ORDER BY', 'FROM latest ORDER BY')},{LANGS_CTE},
fact AS (
  SELECT a.video_id, m.user_id, l.lang_id, m.createTimeISO, m.duration, m.video_likes, m.video_shares,
         m.video_plays, m.video_bookmarks, m.video_comments, {', '.join('a.' + f for f in rubric.FIELDS)}
  FROM video_metadata m JOIN accepted a ON CAST(m.id AS BIGINT) = a.video_id JOIN langs l ON m.lang = l.lang)
SELECT *, {RUN_DATE} AS analysis_date, {RUN_INSTANT} AS created_at FROM fact"""

APPEND_STAMPED = f"SELECT *, {RUN_INSTANT} AS created_at FROM human_labels"

UPSERT_AI_RESULTS = f"WITH {CURRENT_CTE}\nSELECT * FROM current"

LATEST_METADATA_SNAPSHOT = f"WITH {SNAPSHOT_CTE}\nSELECT * EXCLUDE (video_id) FROM snapshot"

RESUME_UNSCORED_MEDIA = f"""
WITH b AS (SELECT max({_batch()}) AS batch FROM media_manifest
           WHERE starts_with(path, 'clips/') AND strpos(substr(path, 7), '/') > 0)
SELECT b.batch, m.path, {_video_id('m.path')} AS video_id FROM media_manifest m, b
WHERE starts_with(m.path, 'clips/' || b.batch || '/') AND ends_with(lower(m.path), '.mp4')
  AND NOT EXISTS (SELECT 1 FROM model_responses r WHERE r.path = m.path AND r.raw_response IS NOT NULL)"""


def _by_measure(key: str, source: str, where: str) -> str:
    parts = [
        f"SELECT {key}, '{name}' AS measure, CAST(count({col}) AS BIGINT) AS n, avg({col}) AS mean "
        f"FROM {source} WHERE {where} GROUP BY {key}"
        for name, col in rubric.MEASURES
    ]
    return " UNION ALL ".join(parts)


ENGAGEMENT_BY_DURATION = f"WITH {FACT_CTE}\n{_by_measure('duration', 'fact', 'duration IS NOT NULL')}"

PEAK_ENGAGEMENT_DURATION = f"""
WITH {FACT_CTE}, d AS ({_by_measure('duration', 'fact', 'duration IS NOT NULL')})
SELECT measure, duration, n, mean FROM (
  SELECT *, row_number() OVER (PARTITION BY measure ORDER BY mean DESC, duration ASC) AS _rn
  FROM d WHERE n >= 1 AND mean IS NOT NULL) WHERE _rn = 1"""

ENGAGEMENT_BY_RATING_LEVEL = f"""
WITH {FACT_CTE}, f2 AS (SELECT *, ai_unexpectedness_rating AS rating FROM fact)
{_by_measure('rating', 'f2', 'rating IS NOT NULL')}"""

POINTS_CTE = f"""{FACT_CTE},
points AS (
  SELECT video_id, count(*) AS n, avg(ai_unexpectedness_rating) AS unexpectedness,
         avg(ai_emotional_intensity) AS intensity, avg(video_plays) AS plays, avg(video_likes) AS likes,
         avg(video_shares) AS shares, avg(video_comments) AS comments
  FROM fact GROUP BY video_id)"""

RATING_ENGAGEMENT_POINTS = f"WITH {POINTS_CTE}\nSELECT * FROM points"

_PAIRS = " UNION ALL ".join(
    f"SELECT '{r}' AS rating, '{m}' AS measure, CAST({r} AS DOUBLE) AS x, CAST({m} AS DOUBLE) AS y FROM points "
    f"WHERE {r} IS NOT NULL AND {m} IS NOT NULL"
    for r, _ in rubric.FOCUS_RATINGS for name in [None] for m, _c in rubric.MEASURES
)

RATING_ENGAGEMENT_SPEARMAN = f"""
WITH {POINTS_CTE},
pairs AS ({_PAIRS}),
ranked AS (
  SELECT rating, measure,
    rank() OVER (PARTITION BY rating, measure ORDER BY x) + (count(*) OVER (PARTITION BY rating, measure, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY rating, measure ORDER BY y) + (count(*) OVER (PARTITION BY rating, measure, y) - 1) / 2.0 AS ry
  FROM pairs),
s AS (SELECT rating, measure, count(*) AS n, covar_pop(rx, ry) AS c, stddev_pop(rx) AS sx, stddev_pop(ry) AS sy
      FROM ranked GROUP BY rating, measure)
SELECT rating, measure, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS rho FROM s"""

RATING_ENGAGEMENT_TREND = f"""
WITH {POINTS_CTE},
pairs AS ({_PAIRS}),
s AS (SELECT rating, measure, count(*) AS n, covar_pop(x, y) AS c, var_pop(x) AS vx, var_pop(y) AS vy,
             avg(x) AS mx, avg(y) AS my FROM pairs GROUP BY rating, measure)
SELECT rating, measure, CAST(n AS BIGINT) AS n,
  CASE WHEN n >= 2 AND vx > 0 THEN c / vx END AS slope,
  CASE WHEN n >= 2 AND vx > 0 THEN my - (c / vx) * mx END AS intercept,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN c * c / (vx * vy) END AS r2 FROM s"""

ENGAGEMENT_RATES = f"""
WITH {SNAPSHOT_CTE}
SELECT video_id, video_plays AS plays,
  CASE WHEN video_plays <> 0 THEN video_likes / video_plays END AS like_rate,
  CASE WHEN video_plays <> 0 THEN video_shares / video_plays END AS share_rate,
  CASE WHEN video_plays <> 0 THEN video_comments / video_plays END AS comment_rate,
  CASE WHEN video_plays <> 0 THEN video_bookmarks / video_plays END AS bookmark_rate
FROM snapshot"""

TOP_VIDEOS_PER_RATING = f"""
WITH {CURRENT_CTE},{SNAPSHOT_CTE},
v AS (SELECT c.ai_unexpectedness_rating AS rating, s.video_id, s.video_plays AS plays
      FROM snapshot s JOIN current c ON s.video_id = c.video_id WHERE c.ai_unexpectedness_rating IS NOT NULL)
SELECT rating, rank, video_id, plays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY rating ORDER BY plays DESC NULLS LAST, video_id ASC) AS BIGINT) AS rank
  FROM v) WHERE rank <= 10"""

ENGAGEMENT_ROLLUP = f"""
WITH {FACT_CTE}
SELECT CASE grouping(l.lang, f.ai_unexpectedness_rating) WHEN 0 THEN 'lang_rating' WHEN 1 THEN 'lang' ELSE 'total' END AS level,
       l.lang, f.ai_unexpectedness_rating AS rating, CAST(count(*) AS BIGINT) AS n, avg(f.video_plays) AS mean_plays
FROM fact f JOIN langs l ON f.lang_id = l.lang_id
GROUP BY ROLLUP (l.lang, f.ai_unexpectedness_rating)"""

_LOCAL_HOUR = (
    "hour(timezone('Asia/Jerusalem', timezone('UTC', try_strptime(createTimeISO, '%Y-%m-%dT%H:%M:%S.%gZ'))))"
)

POSTING_HOUR_ENGAGEMENT = f"""
WITH {SNAPSHOT_CTE},
hrs AS (SELECT CAST({_LOCAL_HOUR} AS BIGINT) AS hour, video_plays FROM snapshot),
ok AS (SELECT * FROM hrs WHERE hour IS NOT NULL),
med AS (SELECT hour, min(video_plays) AS median_plays FROM (
  SELECT hour, video_plays, row_number() OVER (PARTITION BY hour ORDER BY video_plays) AS rn,
         count(*) OVER (PARTITION BY hour) AS m
  FROM ok WHERE video_plays IS NOT NULL) WHERE rn >= ceil(m * 0.5) GROUP BY hour)
SELECT o.hour, CAST(count(*) AS BIGINT) AS n, avg(o.video_plays) AS mean_plays, any_value(med.median_plays) AS median_plays
FROM ok o LEFT JOIN med ON o.hour = med.hour GROUP BY o.hour"""

LANGUAGE_ENGAGEMENT_SUMMARY = f"""
WITH {CURRENT_CTE},{SNAPSHOT_CTE}
SELECT s.lang, CAST(count(*) AS BIGINT) AS videos, CAST(count(c.video_id) AS BIGINT) AS scored,
       avg(s.video_plays) AS mean_plays, avg(c.ai_unexpectedness_rating) AS mean_unexpectedness,
       avg(c.ai_emotional_intensity) AS mean_intensity
FROM snapshot s LEFT JOIN current c ON s.video_id = c.video_id GROUP BY s.lang"""

CREATOR_ENGAGEMENT_SUMMARY = f"""
WITH {CURRENT_CTE},{SNAPSHOT_CTE},
j AS (SELECT s.*, c.video_id AS cid, c.ai_unexpectedness_rating AS u,
        row_number() OVER (PARTITION BY s.user_id ORDER BY s.scraped_at DESC, s.video_id DESC) AS rn
      FROM snapshot s LEFT JOIN current c ON s.video_id = c.video_id)
SELECT user_id, CAST(count(*) AS BIGINT) AS videos, CAST(sum(video_plays) AS BIGINT) AS total_plays,
       avg(video_plays) AS mean_plays, max(CASE WHEN rn = 1 THEN user_followers END) AS followers,
       CAST(count(cid) AS BIGINT) AS scored, avg(u) AS mean_unexpectedness
FROM j GROUP BY user_id"""

HASHTAG_ENGAGEMENT = f"""
WITH {SNAPSHOT_CTE},
t AS (SELECT DISTINCT id, lower(unnest(regexp_extract_all(text, '#[\\p{{L}}\\p{{Nd}}_]+'))) AS tag, video_plays
      FROM snapshot WHERE text IS NOT NULL)
SELECT tag, CAST(count(*) AS BIGINT) AS videos, avg(video_plays) AS mean_plays FROM t GROUP BY tag"""

_RATING_PAIRS = [(a, b) for i, a in enumerate(rubric.RATING_FIELDS) for b in rubric.RATING_FIELDS[i + 1:]]

RATING_CORRELATION_MATRIX = f"""
WITH {CURRENT_CTE},
pairs AS ({' UNION ALL '.join(
    f"SELECT '{a}' AS field_a, '{b}' AS field_b, CAST({a} AS DOUBLE) AS a, CAST({b} AS DOUBLE) AS b FROM current WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a, b in _RATING_PAIRS)}),
s AS (SELECT field_a, field_b, count(*) AS n, covar_pop(a, b) AS c, stddev_pop(a) AS sa, stddev_pop(b) AS sb
      FROM pairs GROUP BY field_a, field_b)
SELECT field_a, field_b, CAST(n AS BIGINT) AS n, CASE WHEN n >= 2 AND sa > 0 AND sb > 0 THEN c / (sa * sb) END AS r FROM s"""

BATCH_INVENTORY = f"""
WITH objs AS (SELECT {_batch()} AS batch, path, size_bytes, ends_with(lower(path), '.mp4') AS video
              FROM media_manifest WHERE starts_with(path, 'clips/') AND strpos(substr(path, 7), '/') > 0),
outc AS (SELECT path, bool_or(raw_response IS NOT NULL) AS answered FROM model_responses GROUP BY path)
SELECT batch, CAST(count(*) AS BIGINT) AS objects, CAST(count(*) FILTER (WHERE video) AS BIGINT) AS videos,
  CAST(coalesce(sum(size_bytes) FILTER (WHERE video), 0) AS BIGINT) AS video_bytes,
  CAST(count(*) FILTER (WHERE video AND answered) AS BIGINT) AS answered,
  CAST(count(*) FILTER (WHERE video AND NOT answered) AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE video AND answered IS NULL) AS BIGINT) AS unscored
FROM objs LEFT JOIN outc USING (path) GROUP BY batch"""

SCORING_ERROR_SUMMARY = f"""
WITH r AS (SELECT DISTINCT ON (response_id) * FROM model_responses ORDER BY response_id)
SELECT {_batch()} AS batch,
  CASE WHEN error IS NULL THEN 'ok' ELSE trim(split_part(error, ':', 1)) END AS kind,
  CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT path) AS BIGINT) AS paths,
  CAST(sum(attempts) AS BIGINT) AS attempts, CAST(max(attempts) AS BIGINT) AS max_attempts
FROM r GROUP BY 1, 2"""

RUBRIC_FIELD_COVERAGE = f"""
WITH {RECORDS_CTE},
long AS ({' UNION ALL '.join(
    f"SELECT '{f}' AS field, " + (f"CASE WHEN {f} <> 'N/A' THEN 1 END AS filled, NULL::BIGINT AS v" if f == rubric.TEXT_FIELD else f"CASE WHEN {f} IS NOT NULL THEN 1 END AS filled, {f} AS v") + " FROM accepted"
    for f in rubric.FIELDS)})
SELECT r.position, r.field, CAST(count(l.field) AS BIGINT) AS n, CAST(count(l.filled) AS BIGINT) AS filled,
  CAST(count(*) FILTER (WHERE l.v IS NOT NULL AND ((r.min_value IS NOT NULL AND l.v < r.min_value) OR (r.max_value IS NOT NULL AND l.v > r.max_value))) AS BIGINT) AS off_scale,
  CASE WHEN count(l.field) > 0 THEN count(l.filled) / count(l.field) END AS filled_rate
FROM rubric_fields r LEFT JOIN long l ON l.field = r.field GROUP BY r.position, r.field"""

OFF_SCALE_RATINGS = f"""
WITH {RECORDS_CTE},
long AS ({' UNION ALL '.join(f"SELECT response_id, video_id, '{f}' AS field, {f} AS value FROM accepted" for f in _NUMERIC)})
SELECT l.response_id, l.video_id, l.field, l.value FROM long l JOIN rubric_fields r ON l.field = r.field
WHERE l.value IS NOT NULL AND ((r.min_value IS NOT NULL AND l.value < r.min_value) OR (r.max_value IS NOT NULL AND l.value > r.max_value))"""

RATING_DISTRIBUTION = f"""
WITH {RECORDS_CTE},
long AS ({' UNION ALL '.join(f"SELECT '{f}' AS field, {f} AS value FROM accepted" for f in _NUMERIC)}),
tot AS (SELECT count(*) AS t FROM accepted)
SELECT field, value, CAST(count(*) AS BIGINT) AS n, count(*) / any_value(t) AS share FROM long, tot GROUP BY field, value"""

FOLLOWER_CHANGES = """
WITH d AS (SELECT DISTINCT user_id, scraped_at, id, TRY_CAST(id AS BIGINT) AS vid, user_followers FROM video_metadata),
w AS (SELECT *, last_value(user_followers IGNORE NULLS) OVER (
        PARTITION BY user_id ORDER BY scraped_at, vid, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
      FROM d)
SELECT user_id, scraped_at, previous, user_followers AS current, user_followers - previous AS change
FROM w WHERE user_followers IS NOT NULL AND previous IS NOT NULL AND user_followers <> previous"""

SCORING_LAG_BY_BATCH = f"""
WITH f AS (SELECT path, min(scored_at) AS first FROM model_responses GROUP BY path),
l AS (SELECT {_batch('m.path')} AS batch, (epoch_us(f.first) - epoch_us(m.modified_at)) / 1e6 AS lag
      FROM media_manifest m JOIN f ON m.path = f.path
      WHERE starts_with(m.path, 'clips/') AND ends_with(lower(m.path), '.mp4')),
med AS (SELECT batch, min(lag) AS p50 FROM (
  SELECT batch, lag, row_number() OVER (PARTITION BY batch ORDER BY lag) AS rn, count(*) OVER (PARTITION BY batch) AS m FROM l)
  WHERE rn >= ceil(m * 0.5) GROUP BY batch)
SELECT l.batch, CAST(count(*) AS BIGINT) AS videos, avg(lag) AS mean_lag_s, any_value(med.p50) AS p50_lag_s, max(lag) AS max_lag_s
FROM l JOIN med USING (batch) GROUP BY l.batch"""

SCORED_WITHOUT_METADATA = f"""
WITH {RECORDS_CTE}
SELECT video_id, CAST(count(*) AS BIGINT) AS n_results, CAST(count(DISTINCT path) AS BIGINT) AS n_paths FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM video_metadata m WHERE TRY_CAST(m.id AS BIGINT) = a.video_id) GROUP BY video_id"""

METADATA_WITHOUT_MEDIA = f"""
WITH stored AS (SELECT DISTINCT {_video_id('path')} AS video_id FROM media_manifest WHERE ends_with(lower(path), '.mp4')),
m AS (SELECT CAST(id AS BIGINT) AS video_id, gcs_path, scraped_at FROM video_metadata)
SELECT video_id, CAST(count(*) AS BIGINT) AS n_rows, arg_max(gcs_path, scraped_at) AS gcs_path FROM m
WHERE video_id NOT IN (SELECT video_id FROM stored WHERE video_id IS NOT NULL) GROUP BY video_id"""

DUPLICATE_RESULTS = f"""
WITH {RECORDS_CTE}
SELECT video_id, CAST(count(*) AS BIGINT) AS n_results, CAST(count(DISTINCT path) AS BIGINT) AS n_paths,
       min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at
FROM accepted GROUP BY video_id HAVING count(*) >= 2"""

_COUNTS = ["duration", "video_likes", "video_shares", "video_plays", "video_bookmarks", "video_comments"]

METADATA_VALIDATION = f"""
WITH m AS (SELECT *, count(*) OVER (PARTITION BY id, scraped_at) AS copies FROM video_metadata),
r AS (
  SELECT id, scraped_at, 'bad_id' AS rule FROM m WHERE NOT regexp_full_match(id, '[+-]?[0-9]+') OR TRY_CAST(id AS BIGINT) IS NULL
  UNION ALL SELECT id, scraped_at, 'no_lang' FROM m WHERE lang IS NULL OR regexp_full_match(lang, '\\s*')
  UNION ALL SELECT id, scraped_at, 'null_count' FROM m WHERE {' OR '.join(c + ' IS NULL' for c in _COUNTS)}
  UNION ALL SELECT id, scraped_at, 'negative_count' FROM m WHERE {' OR '.join(c + ' < 0' for c in _COUNTS)}
  UNION ALL SELECT id, scraped_at, 'repeat' FROM m WHERE copies > 1)
SELECT DISTINCT id, scraped_at, rule FROM r"""

LABEL_DISCREPANCIES = f"""
WITH {MATCHES_CTE}
SELECT config_id, video_id, metric, rater_id, labeled_at, predicted, label, predicted - label AS error
FROM matches WHERE abs(predicted - label) >= 1"""

AGREEMENT_CTE = f"""{MATCHES_CTE},
hp AS (SELECT DISTINCT video_id, metric FROM h WHERE label IS NOT NULL),
nl AS (SELECT metric, count(*) AS n_labels FROM hp GROUP BY metric),
grid AS (SELECT c.config_id, x.metric FROM scoring_configs c,
         (VALUES ('ai_unexpectedness_rating'), ('ai_emotional_intensity')) x(metric)),
st AS (SELECT config_id, metric, count(*) AS n, count(DISTINCT video_id) AS covered,
         avg(abs(predicted - label)) AS mae, avg(predicted - label) AS bias,
         avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS exact_rate
       FROM matches GROUP BY config_id, metric),
agreement AS (
  SELECT g.config_id, g.metric, CAST(coalesce(nl.n_labels, 0) AS BIGINT) AS n_labels, CAST(coalesce(st.n, 0) AS BIGINT) AS n,
    CASE WHEN coalesce(nl.n_labels, 0) > 0 THEN coalesce(st.covered, 0) / nl.n_labels END AS coverage,
    st.mae, st.bias, st.exact_rate
  FROM grid g LEFT JOIN nl ON g.metric = nl.metric LEFT JOIN st ON g.config_id = st.config_id AND g.metric = st.metric)"""

LABEL_AGREEMENT = f"WITH {AGREEMENT_CTE}\nSELECT * FROM agreement"

BEST_SETTINGS = f"""
WITH {AGREEMENT_CTE},
per AS (SELECT config_id, sum(n) AS n, sum(mae * n) / sum(CASE WHEN mae IS NOT NULL THEN n END) AS mae, min(coverage) AS coverage
        FROM agreement GROUP BY config_id)
SELECT CAST(row_number() OVER (ORDER BY per.mae, per.config_id) AS BIGINT) AS rank, per.config_id, CAST(per.n AS BIGINT) AS n,
       per.mae, per.coverage, c.temperature, c.top_p, trim(c.prompt_version, ' \t\n\r') AS prompt_version
FROM per JOIN scoring_configs c ON per.config_id = c.config_id WHERE per.n > 0 AND per.coverage >= 0.9"""

LABEL_COVERAGE = f"""
WITH {CURRENT_CTE},
hp AS (SELECT DISTINCT video_id, lower(trim(metric, ' \t\n\r')) AS metric FROM human_labels WHERE label IS NOT NULL),
j AS (SELECT hp.video_id, hp.metric, c.video_id AS cid,
        CASE hp.metric {' '.join(f"WHEN '{f}' THEN CAST(c.{f} AS VARCHAR)" for f in rubric.FIELDS)} END AS v
      FROM hp LEFT JOIN current c ON hp.video_id = c.video_id)
SELECT video_id, metric, CASE WHEN cid IS NULL THEN 'unscored' ELSE 'null_value' END AS reason FROM j
WHERE cid IS NULL OR v IS NULL"""

INTER_RATER_AGREEMENT = """
WITH h AS (SELECT DISTINCT video_id, lower(trim(metric, ' \t\n\r')) AS metric, label, rater_id, labeled_at
           FROM human_labels WHERE label IS NOT NULL),
l AS (SELECT video_id, metric, rater_id, arg_max(label, labeled_at) AS label FROM h GROUP BY video_id, metric, rater_id),
pairs AS (SELECT a.metric, a.video_id, a.label AS la, b.label AS lb FROM l a JOIN l b
          ON a.video_id = b.video_id AND a.metric = b.metric AND a.rater_id < b.rater_id)
SELECT metric, CAST(count(*) AS BIGINT) AS n_pairs, CAST(count(DISTINCT video_id) AS BIGINT) AS n_videos,
       avg(CASE WHEN la = lb THEN 1.0 ELSE 0.0 END) AS exact_rate, avg(abs(la - lb)) AS mad FROM pairs GROUP BY metric"""

LABEL_CONFUSION_MATRIX = f"""
WITH {MATCHES_CTE}
SELECT config_id, metric, label, predicted, CAST(count(*) AS BIGINT) AS n FROM matches GROUP BY ALL"""

MODEL_HUMAN_SPEARMAN = f"""
WITH {MATCHES_CTE},
ranked AS (SELECT config_id, metric,
  rank() OVER (PARTITION BY config_id, metric ORDER BY predicted) + (count(*) OVER (PARTITION BY config_id, metric, predicted) - 1) / 2.0 AS rx,
  rank() OVER (PARTITION BY config_id, metric ORDER BY label) + (count(*) OVER (PARTITION BY config_id, metric, label) - 1) / 2.0 AS ry
  FROM matches),
s AS (SELECT config_id, metric, count(*) AS n, covar_pop(rx, ry) AS c, stddev_pop(rx) AS sx, stddev_pop(ry) AS sy
      FROM ranked GROUP BY config_id, metric)
SELECT config_id, metric, CAST(n AS BIGINT) AS n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS rho FROM s"""

STREAM_MEDIA_DISCOVERY = f"""
SELECT path, {_batch()} AS batch, {_video_id('path')} AS video_id FROM media_manifest
WHERE starts_with(path, 'clips/') AND ends_with(lower(path), '.mp4')"""

STREAM_SCORING_HEALTH = f"""
WITH {RECORDS_CTE}
SELECT timezone('UTC', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', scored_at))) AS window_start, CAST(count(*) AS BIGINT) AS records,
  CAST(count(error) AS BIGINT) AS errors, CAST(count(*) FILTER (WHERE status = 'bad_json') AS BIGINT) AS bad_json,
  CAST(count(*) FILTER (WHERE status = 'bad_id') AS BIGINT) AS bad_id,
  CAST(count(*) FILTER (WHERE status = 'accepted') AS BIGINT) AS accepted
FROM records GROUP BY 1"""

STREAM_DAILY_UPLOADS = f"""
WITH {SNAPSHOT_CTE},
d AS (SELECT CAST(try_strptime(createTimeISO, '%Y-%m-%dT%H:%M:%S.%gZ') AS DATE) AS day, lang, video_plays FROM snapshot)
SELECT day, lang, CAST(count(*) AS BIGINT) AS videos, CAST(sum(video_plays) AS BIGINT) AS total_plays
FROM d WHERE day IS NOT NULL GROUP BY day, lang"""

REJECTS_BY_REASON = f"""
WITH {RECORDS_CTE}
SELECT {_batch()} AS batch, status AS reason, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT path) AS BIGINT) AS paths, CAST(count(DISTINCT video_id) AS BIGINT) AS videos
FROM records WHERE status <> 'accepted' GROUP BY 1, 2"""

SCORING_THROUGHPUT = f"""
WITH {RECORDS_CTE}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', scored_at))) AS hour, CAST(count(*) AS BIGINT) AS records,
  CAST(count(DISTINCT path) AS BIGINT) AS paths, CAST(sum(attempts) AS BIGINT) AS attempts,
  CAST(count(error) AS BIGINT) AS errors, count(error) / count(*) AS error_share,
  CAST(count(*) FILTER (WHERE status = 'accepted') AS BIGINT) AS accepted
FROM records GROUP BY 1"""

METADATA_AT_SCORING = f"""WITH {RECORDS_CTE}
SELECT response_id, a.video_id, scored_at, m.* EXCLUDE (id, video_id)
FROM accepted a LEFT JOIN LATERAL (
  SELECT id, CAST(id AS BIGINT) AS video_id, scraped_at, user_id, lang, duration, user_followers, video_plays, video_likes,
         video_shares, video_comments, video_bookmarks
  FROM video_metadata v WHERE CAST(v.id AS BIGINT) = a.video_id AND v.scraped_at <= a.scored_at
  ORDER BY v.scraped_at DESC, v.id DESC LIMIT 1) m ON true"""

CREATOR_HISTORY = """WITH one AS (
  SELECT DISTINCT ON (user_id, scraped_at) user_id, scraped_at, user, user_nickname, user_signature, user_followers, user_videos,
         {'a': user, 'b': user_nickname, 'c': user_signature, 'd': user_followers, 'e': user_videos} AS profile
  FROM (SELECT * REPLACE ("user" AS user) FROM video_metadata) ORDER BY user_id, scraped_at, id DESC),
marked AS (SELECT *, row_number() OVER w = 1 OR profile IS DISTINCT FROM lag(profile) OVER w AS begins FROM one
           WINDOW w AS (PARTITION BY user_id ORDER BY scraped_at)),
numbered AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY user_id ORDER BY scraped_at) AS period FROM marked),
periods AS (SELECT user_id, period, min(scraped_at) AS valid_from, any_value(profile) AS p, count(*) AS scrapes
            FROM numbered GROUP BY ALL)
SELECT user_id, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY period) AS valid_to, p.a AS user,
       p.b AS user_nickname, p.c AS user_signature, p.d AS user_followers, p.e AS user_videos, scrapes FROM periods"""

MODEL_ERROR_GROUPS = f"""WITH {SNAPSHOT_CTE},{MATCHES_CTE},
errors AS (SELECT video_id, avg(abs(predicted - label)) AS e FROM matches GROUP BY 1),
v AS (
  SELECT lang, e, list_max(list_filter([0, 10, 20, 30, 60], lambda x: x <= duration)) AS length_from,
         list_max(list_filter([0, 1000, 10000, 100000], lambda x: x <= user_followers)) AS followers_from
  FROM snapshot JOIN errors USING (video_id)),
rows AS (SELECT * FROM v WHERE length_from IS NOT NULL AND followers_from IS NOT NULL),
groups AS (
  SELECT grouping(lang) AS a, grouping(length_from) AS b, grouping(followers_from) AS c, lang, length_from, followers_from, count(*) AS videos
  FROM rows GROUP BY CUBE (lang, length_from, followers_from)),
tested AS (
  SELECT g.*, avg(e) FILTER (inside) AS error, avg(e) FILTER (NOT inside) AS rest_error, count(*) FILTER (NOT inside) AS others,
         var_samp(e) FILTER (inside) / count(*) FILTER (inside) + var_samp(e) FILTER (NOT inside) / count(*) FILTER (NOT inside) AS root
  FROM groups g, LATERAL (SELECT e, (a = 1 OR r.lang IS NOT DISTINCT FROM g.lang) AND (b = 1 OR r.length_from = g.length_from)
                                    AND (c = 1 OR r.followers_from = g.followers_from) AS inside FROM rows r)
  WHERE a + b + c < 3 AND videos >= 20 GROUP BY ALL)
SELECT concat_ws('+', CASE WHEN a = 0 THEN 'lang' END, CASE WHEN b = 0 THEN 'length_from' END, CASE WHEN c = 0 THEN 'followers_from' END)
         AS attributes, lang, length_from, followers_from, videos, error, rest_error,
       CASE WHEN others >= 2 AND root > 1e-12 THEN (error - rest_error) / sqrt(root) END AS z,
       coalesce(others >= 2 AND root > 1e-12 AND (error - rest_error) / sqrt(root) >= 4, false) AS unusual
FROM tested"""

# Query name -> reference SQL.
_REACH = """avg(video_plays) AS mean_plays, avg(video_likes) AS mean_likes, avg(video_shares) AS mean_shares,
  avg(video_comments) AS mean_comments, avg(CASE WHEN video_plays >= 0 THEN ln(1 + video_plays) END) AS mean_log_plays"""

TWIST_TIMING_ENGAGEMENT = f"""
WITH {CURRENT_CTE},{SNAPSHOT_CTE}
SELECT CASE WHEN ai_unexpectedness_duration BETWEEN 0 AND duration
       THEN CAST(least(9, 10 * ai_unexpectedness_duration // duration) AS BIGINT) END AS tenth,
  count(*) AS videos, avg(ai_unexpectedness_rating) AS mean_unexpectedness, {_REACH}
FROM snapshot JOIN current USING (video_id)
WHERE duration > 0 AND ai_unexpectedness_duration IS NOT NULL GROUP BY 1"""

EXPECTATION_GAP_ENGAGEMENT = f"""
WITH {CURRENT_CTE},{SNAPSHOT_CTE}
SELECT ai_expected_desirability AS expected, ai_unexpected_desirability AS actual,
  ai_unexpected_desirability - ai_expected_desirability AS gap, count(*) AS videos, {_REACH}
FROM snapshot JOIN current USING (video_id)
WHERE ai_expected_desirability BETWEEN 1 AND 5 AND ai_unexpected_desirability BETWEEN 1 AND 5 GROUP BY ALL"""


REFERENCE_SQL: dict[str, str] = {
    "list_batches": LIST_BATCHES,
    "scan_media": SCAN_MEDIA,
    "latest_batch_media": LATEST_BATCH_MEDIA,
    "scan_metadata": SCAN_METADATA,
    "with_video_id": WITH_VIDEO_ID,
    "parse_responses": PARSE_RESPONSES,
    "coerce_ratings": COERCE_RATINGS,
    "normalize_analysis": NORMALIZE_ANALYSIS,
    "split_results": SPLIT_RESULTS,
    "ingest_saved_responses": INGEST_SAVED_RESPONSES,
    "with_audit_columns": WITH_AUDIT_COLUMNS,
    "dim_lang": DIM_LANG,
    "dim_user": DIM_USER,
    "dim_video": DIM_VIDEO,
    "fact_video_analytics": FACT_VIDEO_ANALYTICS,
    "publish_star": FACT_VIDEO_ANALYTICS,
    "replay_scoring_run": REPLAY_SCORING_RUN,
    "append_results": INGEST_SAVED_RESPONSES,
    "append_stamped": APPEND_STAMPED,
    "upsert_ai_results": UPSERT_AI_RESULTS,
    "latest_metadata_snapshot": LATEST_METADATA_SNAPSHOT,
    "resume_unscored_media": RESUME_UNSCORED_MEDIA,
    "engagement_by_duration": ENGAGEMENT_BY_DURATION,
    "peak_engagement_duration": PEAK_ENGAGEMENT_DURATION,
    "engagement_by_rating_level": ENGAGEMENT_BY_RATING_LEVEL,
    "rating_engagement_points": RATING_ENGAGEMENT_POINTS,
    "rating_engagement_spearman": RATING_ENGAGEMENT_SPEARMAN,
    "rating_engagement_trend": RATING_ENGAGEMENT_TREND,
    "engagement_rates": ENGAGEMENT_RATES,
    "top_videos_per_rating": TOP_VIDEOS_PER_RATING,
    "engagement_rollup": ENGAGEMENT_ROLLUP,
    "posting_hour_engagement": POSTING_HOUR_ENGAGEMENT,
    "language_engagement_summary": LANGUAGE_ENGAGEMENT_SUMMARY,
    "creator_engagement_summary": CREATOR_ENGAGEMENT_SUMMARY,
    "hashtag_engagement": HASHTAG_ENGAGEMENT,
    "rating_correlation_matrix": RATING_CORRELATION_MATRIX,
    "batch_inventory": BATCH_INVENTORY,
    "scoring_error_summary": SCORING_ERROR_SUMMARY,
    "rubric_field_coverage": RUBRIC_FIELD_COVERAGE,
    "off_scale_ratings": OFF_SCALE_RATINGS,
    "rating_distribution": RATING_DISTRIBUTION,
    "follower_changes": FOLLOWER_CHANGES,
    "scoring_lag_by_batch": SCORING_LAG_BY_BATCH,
    "scored_without_metadata": SCORED_WITHOUT_METADATA,
    "metadata_without_media": METADATA_WITHOUT_MEDIA,
    "duplicate_results": DUPLICATE_RESULTS,
    "metadata_validation": METADATA_VALIDATION,
    "twist_timing_engagement": TWIST_TIMING_ENGAGEMENT,
    "expectation_gap_engagement": EXPECTATION_GAP_ENGAGEMENT,
    "label_discrepancies": LABEL_DISCREPANCIES,
    "label_agreement": LABEL_AGREEMENT,
    "best_settings": BEST_SETTINGS,
    "label_coverage": LABEL_COVERAGE,
    "inter_rater_agreement": INTER_RATER_AGREEMENT,
    "label_confusion_matrix": LABEL_CONFUSION_MATRIX,
    "model_human_spearman": MODEL_HUMAN_SPEARMAN,
    "stream_media_discovery": STREAM_MEDIA_DISCOVERY,
    "stream_response_ingest": INGEST_SAVED_RESPONSES,
    "stream_scoring_health": STREAM_SCORING_HEALTH,
    "stream_latest_metadata": LATEST_METADATA_SNAPSHOT,
    "stream_label_agreement": LABEL_AGREEMENT,
    "stream_daily_uploads": STREAM_DAILY_UPLOADS,
    "rejects_by_reason": REJECTS_BY_REASON,
    "scoring_throughput": SCORING_THROUGHPUT,
    "metadata_at_scoring": METADATA_AT_SCORING,
    "creator_history": CREATOR_HISTORY,
    "model_error_groups": MODEL_ERROR_GROUPS,
}
