"""Default configuration and helpers shared by the built-in queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.llm.mixing import MixtureConfig, cycle_weights
from pricewright.llm.toxicity import ToxicityModel, train_toxicity_model

DEFAULT_MIXTURE = MixtureConfig(cycle_weights(5, 2, 1), budget_share=1.0, max_repeats=3)

# Hold out a third of the documents from classifier training, for use in evaluation.
IS_HOLDOUT = "crc32(string(doc_id)) % 3 = 1"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(f"NOT {IS_HOLDOUT}")
    return labels.selectExpr("doc_id", f"{label_col} AS label")


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    labels = read_training_labels(spark, data_dir, "toxic")
    return train_toxicity_model(docs.filter(f"NOT {IS_HOLDOUT}"), labels)
