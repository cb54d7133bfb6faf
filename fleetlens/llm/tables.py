"""Read corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.tables import DataDir, find_table, require_columns

# Required columns for each table. Extra columns are allowed.
REQUIRED_COLUMNS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: DataDir, table: str) -> DataFrame:
    """Read a table with all its columns, raising an error if a required column is missing."""
    path = find_table(spark, data_dir, table)
    if path is None:
        raise FileNotFoundError(f"no {table}.parquet in {data_dir}")
    df = spark.read.parquet(path)
    require_columns(df.schema, REQUIRED_COLUMNS[table], path)
    return df


def ensure_min_partitions(documents: DataFrame) -> DataFrame:
    """Repartition stored documents by ``doc_id`` only if there are fewer partitions than cores."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents.repartition(cores, "doc_id")
        if documents.rdd.getNumPartitions() < cores
        else documents
    )
