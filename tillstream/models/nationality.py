"""Infer a sale's country from the customer's name and location.

The estimate starts from the overall country distribution and is updated one feature at a time, from
least to most informative: each step takes the country counts for that feature value and smooths
them towards the previous estimate. A null or unseen value leaves the estimate unchanged. Unlike
naive Bayes, this does not treat a person's first name, last name and city as independent evidence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.models.common import in_last_days
from tillstream.operators.lookup import LookupTable
from tillstream.schemas import DOUBLE, STRING
from tillstream.storage import materialize

# Ordered from least to most informative. A final "person" step uses all four combined.
_FEATURES = ("first_name", "last_name", "city", "state")

# Pseudo-count given to the previous estimate at each step.
_SMOOTHING_SALES = 2.0

# Only well-formed country codes are used as labels, so there are at most 676.
_COUNTRY_CODE_PATTERN = r"\A[A-Z]{2}\z"


def infer_nationality(details: DataFrame, held_out_days: int = 14) -> DataFrame:
    """Return the most likely country and its probability for each distinct name and location.

    Rows written in the last ``held_out_days`` are excluded from training, so they can be used to
    measure accuracy.
    """
    is_training = ~in_last_days(details, "written_at", held_out_days)
    label = F.when(
        is_training & F.col("nationality").rlike(_COUNTRY_CODE_PATTERN),
        F.col("nationality"),
    )
    # Deduplicate so that a sale written twice (with the same date) is only counted once.
    sales = details.select(*_FEATURES, label.alias("label"), "tran_date").distinct()
    counts = materialize(sales.groupBy(*_FEATURES, "label").count())
    labelled = counts.dropna(subset="label")

    people = counts.groupBy(*_FEATURES).agg(
        _aggregate_label_counts().alias("by_person")
    )
    label_totals = dict(sorted(labelled.groupBy("label").sum("count").collect()))
    if not label_totals:
        output_types = {"predicted_nationality": STRING, "confidence": DOUBLE}
        return people.select(
            *_FEATURES, *(F.lit(None).cast(t).alias(n) for n, t in output_types.items())
        )

    for feature in _FEATURES:
        feature_counts = labelled.groupBy(feature, "label").agg(
            F.sum("count").alias("count")
        )
        people = LookupTable(
            feature_counts.groupBy(feature).agg(
                _aggregate_label_counts().alias(f"by_{feature}")
            ),
            [feature],
        ).attach(people)

    def compute_posterior(country: Column, estimate: Column) -> Column:
        for step in (*_FEATURES, "person"):
            label_count = F.coalesce(F.col(f"by_{step}.per_label")[country], F.lit(0))
            total_count = F.coalesce(f"by_{step}.rows", F.lit(0))
            estimate = (label_count + _SMOOTHING_SALES * estimate) / (
                total_count + _SMOOTHING_SALES
            )
        return estimate

    labels = F.lit(list(label_totals))
    priors = F.lit(
        [count / sum(label_totals.values()) for count in label_totals.values()]
    )
    scored = people.withColumn("chances", F.zip_with(labels, priors, compute_posterior))
    best_index = F.array_position("chances", F.array_max("chances")).cast("int")
    return scored.select(
        *_FEATURES,
        F.element_at(labels, best_index).alias("predicted_nationality"),
        F.array_max("chances").alias("confidence"),
    )


def _aggregate_label_counts() -> Column:
    """Aggregate one ``count`` per ``label`` into a map and a total, skipping null labels."""
    has_label = F.col("label").isNotNull()
    entries = F.collect_list(F.when(has_label, F.struct("label", "count")))
    total_count = F.sum(F.when(has_label, F.col("count")))
    return F.struct(
        F.map_from_entries(entries).alias("per_label"), total_count.alias("rows")
    )
