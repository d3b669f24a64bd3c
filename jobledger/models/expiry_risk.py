"""Predict which adverts will expire within days, so that they can be rechecked first.

The model is a logistic regression on hashed categorical features, so its size is bounded
regardless of the number of sites, and unseen values contribute nothing to the score.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.times import parse_iso_date
from jobledger.operators.columns import with_columns
from jobledger.operators.dedup import first_per_key
from jobledger.operators.joins import keep_matching, mark_matching
from jobledger.sources.scratch import Scratch

HOLDOUT_FILTER = "row_id % 5 = 0"

# Size of the hashed feature space. Pass a larger value for more than 10,000 sites.
NUM_HASH_FEATURES = 2**16

_LABEL = "double(vanished)"
# L2 regularization strength, expressed as the precision of a normal prior on each weight.
_PRIOR_PRECISION = 2.0


@dataclass(frozen=True)
class Evaluation:
    """Holdout examples with their predicted `risk`, and the area under the ROC curve."""

    predictions: DataFrame
    area_under_roc: float


def label_adverts(crawls: DataFrame) -> DataFrame:
    """Label adverts in the earliest crawl as `vanished` if they are missing from the latest crawl.

    Sites that the latest crawl skipped are excluded, since their outcome is unknown.
    """
    min_date, max_date = crawls.selectExpr("min(crawl_date)", "max(crawl_date)").first()
    advert_key = ["website", "url"]
    first_crawl = crawls.filter(F.col("crawl_date") == min_date).dropna(
        subset=advert_key
    )
    last_crawl = crawls.filter(F.col("crawl_date") == max_date)
    adverts = keep_matching(
        first_per_key(first_crawl, advert_key, "row_id"), last_crawl, ["website"]
    )
    flagged = mark_matching(adverts, last_crawl, advert_key, "online")
    return with_columns(flagged, vanished="NOT online").drop("online")


def _with_features(adverts: DataFrame, num_features: int) -> DataFrame:
    raw_features = with_columns(
        with_columns(adverts, _posted=parse_iso_date("left(postedDate, 10)")),
        _kind="coalesce(employmentType, '')",
        _age="coalesce(string(floor(log2(1 + datediff(crawl_date, _posted)))), '')",
    )
    hasher = FeatureHasher(
        inputCols=["website", "_kind", "_age"],
        outputCol="features",
        numFeatures=num_features,
    )
    return hasher.transform(raw_features)


def train(
    crawls: DataFrame,
    model_path: str,
    scratch: Scratch,
    num_features: int = NUM_HASH_FEATURES,
) -> Evaluation:
    """Fit on the training split, save to a new `model_path` and evaluate on the holdout set."""
    examples = scratch.write(
        label_adverts(crawls).select(
            "row_id",
            "crawl_date",
            "website",
            "url",
            "employmentType",
            "postedDate",
            "vanished",
        ),
        training=f"count_if(NOT {HOLDOUT_FILTER})",
    )
    # Add one featureless example per class so the fit is well defined even with little or no data.
    train_df = with_columns(
        examples.rows.filter(f"NOT {HOLDOUT_FILTER}"), label=_LABEL
    ).unionByName(
        scratch.spark.range(2, numPartitions=1).selectExpr("double(id) AS label"),
        allowMissingColumns=True,
    )
    reg_param = _PRIOR_PRECISION / (examples.metrics["training"] + 2)
    estimator = LogisticRegression(regParam=reg_param, standardization=False, tol=1e-4)
    estimator.fit(_with_features(train_df, num_features)).save(model_path)

    # Score with the saved model: a freshly fitted one serializes its SparkSession into every task.
    predictions = score(examples.rows.filter(HOLDOUT_FILTER), model_path)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return Evaluation(
        predictions, evaluator.evaluate(with_columns(predictions, label=_LABEL))
    )


def score(crawl: DataFrame, model_path: str) -> DataFrame:
    """Add `risk`, the predicted probability of expiry, to each row of a crawl."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(_with_features(crawl, model.numFeatures))
    return scored.select(
        *crawl.columns, vector_to_array("probability")[1].alias("risk")
    )
