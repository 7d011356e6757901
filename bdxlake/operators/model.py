"""Predicting the critical data-quality flag of claim rows that have not been checked yet.

Labels are the latest check per claim. Features are data-quality signals
of the claim columns (missing or negative money, missing parties and dates,
dates out of order) and the hashed party names, since some names stand for
parties nobody could identify. A logistic regression is trained
with Spark ML on labeled ids outside the held-out fifth (id % 5 = 0), and
scored on unlabeled and held-out ids; the held-out area under the ROC curve
is measured on the same run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bdxlake.functions.keys import TESTED_RESERVES, UMR
from bdxlake.functions.text import fold

PARTY_NAMES = ["Coverholder_Name", "TPA_Name"]


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("double")


def quality_features() -> dict[str, Column]:
    """Named 0/1 signals of a claim row's data quality."""
    feats = {
        "no_umr": _flag(F.col(UMR).isNull() | (F.rtrim(F.col(UMR)) == "")),
        "no_period": _flag(F.col("Reporting_Period_End_Date").isNull()),
        "no_coverholder": _flag(F.col("Coverholder_Name").isNull()),
        "no_tpa": _flag(F.col("TPA_Name").isNull()),
        "no_loss_date": _flag(F.col("Date_of_Loss_From").isNull()),
        "loss_after_claim": _flag(F.col("Date_of_Loss_From") > F.col("Date_Claim_Made")),
        "closed_before_made": _flag(F.col("Date_Closed") < F.col("Date_Claim_Made")),
        "made_after_period": _flag(F.col("Date_Claim_Made") > F.col("Reporting_Period_End_Date")),
        "negative_incurred": _flag(F.col("Total_Incurred") < 0),
        "no_incurred": _flag(F.col("Total_Incurred").isNull()),
        "no_status": _flag(F.col("Claim_Status").isNull() | (F.rtrim(F.col("Claim_Status")) == "")),
        "no_year": _flag(F.col("Year_of_Account").isNull()),
        "no_currency": _flag(F.col("Settlement_Currency").isNull()),
    }
    for c in TESTED_RESERVES + ["Reserve_Defence_Fees"]:
        feats[f"null_{c}"] = _flag(F.col(c).isNull())
        feats[f"negative_{c}"] = _flag(F.col(c) < 0)
    return feats


def latest_labels(checks: DataFrame) -> DataFrame:
    """(id, label): the critical flag of each claim's latest check; ties take the larger flag."""
    latest = checks.groupBy(F.col("data_row_id").alias("id")).agg(
        F.max(F.struct("checked_on", "Critical_Error_Flag")).alias("_l")
    )
    return latest.select("id", F.col("_l.Critical_Error_Flag").cast("double").alias("label"))


@dataclass(frozen=True)
class FlagModelResult:
    scores: DataFrame
    held_out_auc: float


def critical_flag_model(
    claims: DataFrame, checks: DataFrame, holdout_mod: int = 5, name_features: int = 4096
) -> FlagModelResult:
    """Train on labeled ids outside the held-out set; score unlabeled and held-out ids."""
    feats = quality_features()
    signals = [v.alias(k) for k, v in feats.items()]
    names = [fold(c).alias(c) for c in PARTY_NAMES]
    rows = claims.select("id", *signals, *names).dropDuplicates(["id"])
    rows = rows.join(latest_labels(checks), "id", "left")
    held = (F.col("id") % holdout_mod) == 0
    labeled = F.col("label").isNotNull()
    hasher = FeatureHasher(inputCols=PARTY_NAMES, outputCol="names", numFeatures=name_features)
    assembler = VectorAssembler(inputCols=[*feats, "names"], outputCol="features")
    data = assembler.transform(hasher.transform(rows))
    train = data.where(labeled & ~held)
    model = LogisticRegression(maxIter=50, regParam=0.001, labelCol="label").fit(train)
    scored = model.transform(data.where(~labeled | held)).withColumn(
        "p_critical", vector_to_array("probability")[1]
    )
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        scored.where(labeled)
    )
    return FlagModelResult(scores=scored.select("id", "p_critical"), held_out_auc=auc)
