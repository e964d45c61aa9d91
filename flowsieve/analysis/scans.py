"""Outlier scans that build features, fit an isolation forest to the input and score each row."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.analysis.reports import select_anomalies
from flowsieve.errors import EmptyInputError
from flowsieve.functions.log_lines import REQUEST_FIELDS
from flowsieve.functions.names import column
from flowsieve.functions.numbers import rounded
from flowsieve.models import isolation_forest
from flowsieve.models.isolation_forest import (
    DEFAULT_FOREST,
    Forest,
    ForestSettings,
    is_anomaly,
)
from flowsieve.operators.flows import SCAN_FEATURES, all_finite
from flowsieve.operators.lookup import Lookup
from flowsieve.operators.requests import (
    WEB_FEATURES,
    count_requests_by_ip,
    is_failed,
    split_by_outcome,
)
from flowsieve.sources import filesystem
from flowsieve.sources.evidence import write_evidence
from flowsieve.sources.storage import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WebModel:
    """Web scan model holding per-IP counts and an isolation forest fitted to all requests."""

    addresses: Lookup
    forest: Forest

    @classmethod
    def fit(
        cls, requests: DataFrame, settings: ForestSettings = DEFAULT_FOREST
    ) -> "WebModel":
        """Fit the model to individual or pre-aggregated requests in a single pass."""
        ip_lookup = Lookup.build(count_requests_by_ip(requests), ["ip"], "ip_count")
        nodes = fit_web_forest(ip_lookup.table, ip_lookup.n_rows, settings)
        return cls(ip_lookup, Forest.from_nodes(nodes, WEB_FEATURES))

    def require_requests(self, target: str) -> None:
        """Raise `EmptyInputError` if the log has no requests, so it is not reported as healthy."""
        if self.addresses.n_rows == 0:
            raise EmptyInputError(
                f"No line of {target} is a request in Combined Log Format"
            )

    def scored_tally(self) -> DataFrame:
        """Return `n_requests` and scores for each `ip` and `error_flag`.

        This is sufficient for per-IP reports and avoids rereading the log.
        """
        return self.forest.score(split_by_outcome(self.addresses.table))

    def score(self, requests: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add `ip_count`, `isolation_score` and `anomaly_score` to requests or request counts.

        Scores are computed per IP for both outcomes, so the request rows stay in the JVM.
        `spread_by` lists the salting columns, which should vary among the rows of one IP.
        """
        outcome_scores = {
            name: self.forest.score_of(F.col("ip_count"), F.lit(error_flag))
            for error_flag, name in enumerate(("_if_served", "_if_failed"))
        }
        score_lookup = self.addresses.extend(lambda df: df.withColumns(outcome_scores))
        request_score = F.when(is_failed(), F.col("_if_failed")).otherwise(
            F.col("_if_served")
        )
        return isolation_forest.with_anomaly_score(
            score_lookup.attach(requests, spread_by).select(
                *requests.columns, "ip_count", request_score.alias("isolation_score")
            )
        )


def scan_requests(
    requests: DataFrame,
    output_dir: str,
    target: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Score every request, and export the anomalous ones with all their columns as evidence.

    Raises `EmptyInputError` if there are no requests.
    """
    model = WebModel.fit(requests, settings)
    model.require_requests(target)
    # On a large log this join shuffles every request, so materialize it to avoid recomputation.
    scored = model.score(requests, spread_by=["timestamp"])
    extra_cols = requests.drop(*REQUEST_FIELDS, *WEB_FEATURES).columns
    scored = materialize(
        scored.select(
            *extra_cols,
            *REQUEST_FIELDS,
            *WEB_FEATURES,
            "isolation_score",
            "anomaly_score",
        )
    )
    write_evidence(select_anomalies(scored), output_dir, target)
    return scored


def scan_flows(
    flows: DataFrame,
    output_dir: str,
    target: str,
    features: Sequence[str] = SCAN_FEATURES,
    row_id: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
    returned: Sequence[str] | None = None,
) -> DataFrame:
    """Score zero-filled flows, and export the anomalous ones with all their columns as evidence.

    Flows with infinite features are not scored. They are written to `<output_dir>/unscored`
    with the names of those features. Raises `EmptyInputError` if there are no flows.

    Flows are scored once and materialized. If `returned` is given, only those columns and the
    scores are returned, and other non-feature columns are stored only for the exported rows.
    """
    scored = score_flows(flows, features, row_id, settings)
    returned = [*(returned or flows.columns), "isolation_score", "anomaly_score"]
    should_export = is_anomaly() | ~all_finite(features)
    export_only_cols = set(scored.columns) - {*returned, *features}
    scored, metrics = materialize_with_metrics(
        scored.withColumns(
            {name: F.when(should_export, column(name)) for name in export_only_cols}
        ),
        {
            "n_flows": F.count("*"),
            **{name: F.count_if(~all_finite([name])) for name in features},
        },
    )
    if metrics.pop("n_flows") == 0:
        raise EmptyInputError(f"{target} holds no flow")
    for name, count in metrics.items():
        if count:
            logger.warning(
                "%s: %d flows are not scored, as %s is infinite", target, count, name
            )
    unscored_dir = f"{output_dir}/unscored"
    # Replace any previous output, even with an empty result, so stale rows do not appear current.
    if any(metrics.values()) or filesystem.exists(flows.sparkSession, unscored_dir):
        _write_unscored_flows(scored, features, unscored_dir)
    write_evidence(select_anomalies(scored), output_dir, target)
    return scored.select(*map(column, returned))


def fit_web_forest(
    ip_counts: DataFrame, n_requests: int, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Fit a forest to all requests using their per-IP counts as weights, and return its nodes."""
    return isolation_forest.fit_weighted_forest(
        split_by_outcome(ip_counts),
        WEB_FEATURES,
        F.col("n_requests"),
        n_requests,
        settings,
    )


def score_addresses_by(
    requests: DataFrame, group_col: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Like `WebModel.scored_tally`, with separate counts and a forest per `group_col` value."""
    counts = split_by_outcome(materialize(count_requests_by_ip(requests, [group_col])))
    row_id = ["ip", "error_flag"]
    weight = F.col("n_requests")
    scoring_input = isolation_forest.with_group_size(
        counts, [group_col], row_id, weight
    )
    return isolation_forest.score_groups(
        scoring_input, [group_col], WEB_FEATURES, row_id, weight, settings
    )


def fit_flow_forest(
    flows: DataFrame,
    features: Sequence[str] = SCAN_FEATURES,
    row_id: str | None = "flow_id",
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Fit a forest to the zero-filled flows whose features are all finite, and return its nodes."""
    finite_flows = flows.filter(all_finite(features))
    return isolation_forest.fit_forest(finite_flows, features, row_id, settings)


def score_flows(
    flows: DataFrame,
    features: Sequence[str] = SCAN_FEATURES,
    row_id: str | None = "flow_id",
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Add isolation and anomaly scores to zero-filled flows, or nulls if a feature is infinite."""
    nodes = fit_flow_forest(flows, features, row_id, settings)
    return Forest.from_nodes(nodes, features).score(flows)


def score_flows_by(
    flows: DataFrame, group_col: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Like `score_flows`, with a separate forest per `group_col` value."""
    row_id = ["flow_id"]
    weight = all_finite().cast("int")
    scoring_input = isolation_forest.with_group_size(flows, [group_col], row_id, weight)
    return isolation_forest.score_groups(
        scoring_input, [group_col], SCAN_FEATURES, row_id, weight, settings
    )


def explain_outliers(anomalies: DataFrame, forest: Forest) -> DataFrame:
    """Add each feature's contribution to a row's isolation score.

    A split that sends a row to a small child node shortens its path, and that reduction is
    attributed to the split's feature. The `<feature>_effect` columns sum to
    log2(2 * isolation_score), which is 0 at the anomaly threshold. `top_feature` is the largest
    contributor, and `top_direction` indicates whether its value was unusually 'high' or 'low'.
    """
    effects, candidates = {}, []
    for i, name in enumerate(forest.features):
        low = F.col("_sides")[2 * i]
        high = F.col("_sides")[2 * i + 1]
        direction = F.when(high >= low, "high").otherwise("low").alias("direction")
        effects[f"{name}_effect"] = rounded(low + high)
        candidates.append(
            F.struct((low + high).alias("effect"), F.lit(name).alias("name"), direction)
        )
    top = F.array_max(F.array(*candidates))
    return (
        anomalies.withColumn("_sides", forest.effects())
        .withColumns(
            {**effects, "top_feature": top["name"], "top_direction": top["direction"]}
        )
        .drop("_sides")
    )


def _write_unscored_flows(
    scored: DataFrame, features: Sequence[str], output_dir: str
) -> None:
    infinite_cols = F.array_compact(
        F.array(*(F.when(~all_finite([name]), name) for name in features))
    )
    unscored = scored.filter(~all_finite(features)).drop(
        "isolation_score", "anomaly_score"
    )
    with filesystem.new_version(scored.sparkSession, output_dir) as version_dir:
        unscored.withColumn("infinite_columns", infinite_cols).write.parquet(
            version_dir
        )
