"""Column expressions for relevance labels and the train/holdout query split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscout.functions.text import md5_bucket

# Score for each rater-assigned relevance grade. Any other label counts as irrelevant.
GRADE_SCORES = {"exact": 1.0, "partial": 0.75, "irrelevant": 0.0}

# Minimum mean score for a product to count as relevant to a query.
RELEVANT_GRADE = 0.5

TRAIN, HOLDOUT = "train", "holdout"


def label_score(label_col: str = "label") -> Column:
    """Map a relevance label to its score. Matching is case-insensitive but does not trim whitespace."""
    grade = F.lower(label_col)
    return (
        F.when(grade == "exact", GRADE_SCORES["exact"])
        .when(grade == "partial", GRADE_SCORES["partial"])
        .otherwise(GRADE_SCORES["irrelevant"])
    )


def grade_name(score_col: str = "score") -> Column:
    """Map a score back to its grade name."""
    grades_by_score = F.map_from_arrays(
        F.lit(list(GRADE_SCORES.values())), F.lit(list(GRADE_SCORES))
    )
    return grades_by_score[F.col(score_col)]


def query_split(query_id_col: str = "query_id", train_tenths: int = 8) -> Column:
    """Assign ``train`` or ``holdout`` by hashing the query id, so the split stays stable as rows are added."""
    return F.when(md5_bucket(query_id_col, 10) < train_tenths, TRAIN).otherwise(HOLDOUT)
