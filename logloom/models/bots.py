"""Classify clients as bots or humans based on their request behaviour."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.status import is_client_error
from logloom.storage import Folder, materialize_with_metrics

# Request columns required for feature extraction.
REQUEST_INPUTS = (
    "client_ip",
    "start_time",
    "method",
    "target",
    "response_code",
    "auth_user",
    "http_referer",
    "http_user_agent",
)

_PAGE_ASSET = r"\.(?:css|js|png|jpe?g|gif|svg|ico|woff2?)(?:\?|$)"
_ROBOT_AGENT = "(?i)bot|crawl|spider|probe|scan|https?://"

_log = logging.getLogger(__name__)


def client_features(requests: DataFrame) -> DataFrame:
    """Compute each client's ``requests`` count and ``features`` struct. The IP address is not a feature."""
    user_agent = F.col("http_user_agent")
    target = F.col("target")
    method = F.upper("method")
    indicators = {
        "has_referer": F.isnotnull("http_referer"),
        "signed_in": F.isnotnull("auth_user"),
        "only_headers": method == "HEAD",
        "sends_data": method.isin("POST", "PUT"),
        "loads_assets": target.rlike(_PAGE_ASSET),
        "calls_api": target.contains("/api/"),
        "has_query": target.contains("?"),
        "home_page": target == "/",
        "client_error": is_client_error("response_code"),
        "no_agent": user_agent.isNull(),
        "robot_agent": user_agent.rlike(_ROBOT_AGENT),
        "agent_names_platform": user_agent.contains("("),
    }
    request_count = F.count("*")
    epoch_seconds = F.unix_seconds("start_time")
    features = F.struct(
        F.log(request_count).alias("log_requests"),
        F.log1p((F.max(epoch_seconds) - F.min(epoch_seconds)) / request_count).alias(
            "log_mean_pause"
        ),
        *(
            (F.count_if(indicator) / request_count).alias(name)
            for name, indicator in indicators.items()
        ),
    )
    return requests.groupBy("client_ip").agg(
        request_count.alias("requests"), features.alias("features")
    )


def with_split(clients: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label`` and ``split``, holding out about 25% of labelled clients for testing by IP hash."""
    split = (
        F.when(F.isnull("is_bot"), "unlabelled")
        .when(F.crc32(F.col("client_ip").cast("binary")) % 4 == 0, "test")
        .otherwise("train")
    )
    labelled = clients.join(labels, "client_ip", "left")
    return labelled.withColumns(
        {"split": split, "label": F.col("is_bot").cast("double")}
    )


@dataclass(frozen=True)
class BotModel:
    """A logistic regression model with one weight per feature. An untrained model scores all clients 0.5."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, clients: DataFrame) -> BotModel:
        """Train on :func:`client_features` output with a ``label`` column. Both classes must be present."""
        training_data = clients.select(
            "label", array_to_vector(F.array("features.*")).alias("features")
        )
        lr_model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_data)
        feature_names = clients.schema["features"].dataType.names
        return cls(
            lr_model.intercept,
            dict(zip(feature_names, lr_model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BotModel:
        return cls(**json.loads(Folder(spark, path).read_text("model.json")))

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).write_text("model.json", json.dumps(asdict(self)))

    def score(self, clients: DataFrame) -> DataFrame:
        """Add ``bot_score`` (0 to 1) and ``predicted_bot`` to the output of :func:`client_features`."""
        terms = (
            F.col("features")[name] * weight for name, weight in self.weights.items()
        )
        log_odds = sum(terms, F.lit(self.intercept))
        scored = clients.withColumn("bot_score", 1 / (1 + F.exp(-log_odds)))
        return scored.withColumn("predicted_bot", F.col("bot_score") > 0.5)


def train_bot_model(
    requests: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Fit the model on the training split, save it, and return scores for all clients.

    The test-set ROC AUC is written to ``quality.json`` in the model directory.
    """
    class_counts = {
        f"{split}_{name}": F.count_if(
            (F.col("split") == split) & (F.col("label") == label)
        )
        for split in ("train", "test")
        for label, name in enumerate(("people", "bots"))
    }
    clients, metrics = materialize_with_metrics(
        with_split(client_features(requests), labels), "clients", **class_counts
    )

    has_both_classes = metrics["train_people"] and metrics["train_bots"]
    model = (
        BotModel.fit(clients.filter("split = 'train'"))
        if has_both_classes
        else BotModel()
    )
    model.save(requests.sparkSession, model_path)
    scored = model.score(clients)

    metrics["test_auc"] = None
    if metrics["test_people"] and metrics["test_bots"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="bot_score", numBins=0
        )
        metrics["test_auc"] = evaluator.evaluate(scored.filter("split = 'test'"))
    Folder(requests.sparkSession, model_path).write_text(
        "quality.json", json.dumps(metrics)
    )
    _log.info("bot model saved to %s: %s", model_path, metrics)
    return scored.select("client_ip", "split", "requests", "bot_score", "predicted_bot")
