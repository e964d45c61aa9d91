"""Schemas and readers for the input tables. Each is a file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

_FLOW_MEASURES = (
    "flow_duration string, flow_iat_mean string, fwd_packets string, bwd_packets string, "
    "fwd_pkt_len_mean string, bwd_pkt_len_mean string"
)

SCHEMAS = {
    "access_log": (
        "line_id bigint, site string, file_name string, line_no bigint, "
        "received_at timestamp_ntz, line_text string"
    ),
    "flow_captures": (
        "flow_id bigint, file_name string, started_at timestamp_ntz, source_ip string, "
        f"destination_ip string, destination_port int, {_FLOW_MEASURES}, sensor_note string"
    ),
    "labelled_flows": f"flow_id bigint, file_name string, {_FLOW_MEASURES}, label_name string",
    "flow_feed": (
        "record_id bigint, file_name string, written_at timestamp_ntz, "
        f"{_FLOW_MEASURES}, label_name string"
    ),
    "uploads": "upload_id bigint, file_name string, uploaded_at timestamp_ntz, file_bytes binary",
    # The two category columns are optional and are read as null when missing from the files.
    "saved_models": (
        "model_id bigint, saved_at timestamp_ntz, label_names array<string>, "
        "category_maps map<string, array<double>>"
    ),
    "model_trees": (
        "tree_id bigint, model_id bigint, tree_no int, tree_weight double, "
        "nodes array<struct<node_no int, feature_no int, threshold double, node_value double, "
        "left_categories array<double>>>"
    ),
}

# Process a backlog in micro-batches of this size to limit reprocessing after a restart.
MAX_BATCH_BYTES = 256 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a stream of its existing files and any files added later."""
    # The braces turn the path into a glob, which can match a single file as well as a folder.
    pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(pattern)
