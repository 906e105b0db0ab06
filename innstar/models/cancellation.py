"""Booking cancellation prediction from features available at booking time."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from innstar import hotel
from innstar.bookings import delivered_states, latest_bookings
from innstar.functions.clock import timestamp_ntz_literal
from innstar.operators.frames import union_all
from innstar.operators.skew import lookup_join
from innstar.sources.feeds import FeedFolder
from innstar.sources.load_log import Load
from innstar.sources.scratch import materialize, create_scratch_folder
from innstar.sources.tables import TableSet

LEAD_DAYS = "datediff(checkin_date, date(created_at))"

# SQL expression for each feature. Day counts are clipped to limit outliers from mistyped dates.
FEATURES = {
    "lead": f"least(greatest({LEAD_DAYS}, 0), 365)",
    "nights": "least(greatest(datediff(checkout_date, checkin_date), 0), 21)",
    "purpose": "lower(trim(visit_purpose))",
    "room": "room_category_id",
}
CATEGORICAL_FEATURES = ("purpose", "room")
# Number of hash buckets for categorical features. Hashing handles unseen values with no vocabulary.
HASHED_FEATURES = 4096
# Categories with fewer bookings are set to null, as they are too rare to estimate a coefficient.
MIN_BOOKINGS_PER_CATEGORY = 20


def cancellation_model(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Train on bookings made before July 2025, save the model, and score the later bookings."""
    root = root or create_scratch_folder(spark)
    feeds = FeedFolder(spark, source_dir)
    bookings = latest_bookings(feeds)
    before_cutoff = col("created_at") < timestamp_ntz_literal(hotel.MID_YEAR)
    models = TableSet(spark, root, "cancellation", layer="models")

    def retrain(load: Load) -> int:
        path = models.location("model", load)
        return train(bookings.filter(before_cutoff), delivered_states(feeds), path)

    models.release(retrain)
    return score(bookings.filter(~before_cutoff), models.location("model"))


def train(bookings: DataFrame, states: DataFrame, model_path: str) -> int:
    """Fit a logistic regression to the bookings that were either cancelled or checked in.

    Bookings with identical features and labels are aggregated into weighted examples, so each
    iteration processes far fewer rows. The model is saved to ``model_path``, which must not
    exist yet. Returns the number of bookings used for training.
    """
    labeled = bookings.join(
        states.filter("status IN ('cancelled', 'checked_in')"), "booking_id"
    )
    weighted = (
        _with_feature_columns(labeled)
        .groupBy(*FEATURES, F.expr("double(status = 'cancelled') AS label"))
        .agg(F.expr("double(count(*)) AS weight"))
    )
    # A pseudo-count of 0.5 per class, with null features, keeps the fit defined if one is absent.
    pseudo_counts = bookings.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    examples = materialized = materialize(union_all([weighted, pseudo_counts]))
    for feature in CATEGORICAL_FEATURES:
        category_counts = materialized.groupBy(feature).agg(
            F.expr("sum(weight) AS uses")
        )
        null_if_rare = F.expr(
            f"if(uses >= {MIN_BOOKINGS_PER_CATEGORY}, {feature}, NULL)"
        )
        examples = lookup_join(
            examples, category_counts, [feature], "left", probe=materialized
        )
        examples = examples.withColumn(feature, null_if_rare).drop("uses")
    regression = LogisticRegression(weightCol="weight", regParam=0.005, tol=1e-5)
    regression.fit(_with_feature_vector(examples)).save(model_path)
    return materialized.selectExpr("sum(floor(weight))").first()[0]


def score(bookings: DataFrame, model_path: str) -> DataFrame:
    """Score bookings with a saved model, returning ``lead_days`` and ``cancel_probability``."""
    model = LogisticRegressionModel.load(model_path)
    return model.transform(
        _with_feature_vector(_with_feature_columns(bookings))
    ).select(
        "booking_id",
        F.expr(f"{LEAD_DAYS} AS lead_days"),
        vector_to_array(col("probability"))[1].alias("cancel_probability"),
    )


def _with_feature_columns(bookings: DataFrame) -> DataFrame:
    return bookings.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in FEATURES.items())
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(CATEGORICAL_FEATURES),
        outputCol="texts",
        numFeatures=HASHED_FEATURES,
    )
    numeric_exprs = {
        "log_lead": "ln(1 + lead)",
        "quarters": "lead / 90",
        "weeks": "nights / 7",
    }
    scaled = df.withColumns(
        {name: F.expr(f"nvl({x}, 0)") for name, x in numeric_exprs.items()}
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_exprs, "texts"], outputCol="features"
    )
    return assembler.transform(hasher.transform(scaled))
