"""The scoring rubric: the 12 answer fields a model returns for each video.

The field names are part of the results table's schema and must stay exactly as below, in answer
order. Ten are 1-5 ratings, one is a number of seconds, and one is free text.
"""

from __future__ import annotations

# The 12 rubric answer fields, in answer order (position 1..12).
FIELDS: tuple[str, ...] = (
    "ai_unexpectedness_rating",
    "ai_unexpectedness_duration",
    "ai_expectation_violation_description",
    "ai_emotional_intensity",
    "ai_positivity",
    "ai_negativity",
    "ai_expected_desirability",
    "ai_unexpected_desirability",
    "ai_emotional_spatial_closeness",
    "ai_cognitive_interruption",
    "ai_perceived_realism",
    "ai_sexual_content_rating",
)

# The one free-text field; every other field is converted to a 64-bit integer.
TEXT_FIELD = "ai_expectation_violation_description"

# The one field measured in seconds rather than on the 1-5 scale.
SECONDS_FIELD = "ai_unexpectedness_duration"

NUMERIC_FIELDS: tuple[str, ...] = tuple(f for f in FIELDS if f != TEXT_FIELD)
RATING_FIELDS: tuple[str, ...] = tuple(f for f in NUMERIC_FIELDS if f != SECONDS_FIELD)

# Placeholder the scoring job stores for an unknown or missing description.
MISSING_TEXT = "N/A"

# Columns of the permanent results table, in order.
RESULT_COLUMNS: tuple[str, ...] = ("video_id",) + FIELDS

RESULTS_DDL = "video_id BIGINT, " + ", ".join(
    f"{f} {'STRING' if f == TEXT_FIELD else 'BIGINT'}" for f in FIELDS
)

# Engagement measures analysed against ratings and video length, and their metadata columns.
MEASURES: tuple[tuple[str, str], ...] = (
    ("plays", "video_plays"),
    ("likes", "video_likes"),
    ("shares", "video_shares"),
    ("comments", "video_comments"),
)

# The two ratings humans label and the engagement analyses focus on.
FOCUS_RATINGS: tuple[tuple[str, str], ...] = (
    ("unexpectedness", "ai_unexpectedness_rating"),
    ("intensity", "ai_emotional_intensity"),
)

# Project time zone: the results' analysis_date is a calendar date here.
PROJECT_TZ = "Asia/Jerusalem"

# Production generation settings of the scoring job.
DEFAULT_SETTINGS = {"temperature": 0.5, "top_p": 0.95, "seed": 42, "max_output_tokens": 8000}
