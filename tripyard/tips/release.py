"""End-to-end training pipelines that save or export a model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tripyard.services import YELLOW
from tripyard.tips.evaluation import metrics
from tripyard.tips.features import (
    EVAL,
    SPLIT,
    ModelSpec,
    extract_features,
    filter_labelled,
    training_rows,
    with_holdout_split,
)
from tripyard.tips.model import LinearModel
from tripyard.tips.registry import ModelRegistry
from tripyard.tips.serving import score_requests, deduplicate_requests
from tripyard.tips.training import train
from tripyard.warehouse.layer import Layer
from tripyard.warehouse.layouts import DayTable

log = logging.getLogger(__name__)


def train_and_predict(
    layer: Layer, model_name: str, df: DataFrame, label: str
) -> DataFrame:
    """Regress ``label`` on all other columns, save the model, then reload it and predict.

    The model is saved as the table ``model_name``. Returns the labelled rows with
    ``data_split`` and ``predicted_<label>`` added.
    """
    spec = ModelSpec.of(df, label)
    split_df = with_holdout_split(spec.usable_rows(df))
    terms_df = layer.replace_table(
        model_name, train(training_rows(split_df), design=spec).terms
    )
    return LinearModel.stored(terms_df).predict(split_df)


def train_and_serve_tip_model(
    layer: Layer,
    trips_df: DataFrame,
    requests_df: DataFrame,
    registry: ModelRegistry,
    model_name: str,
    version: int,
) -> DataFrame:
    """Train a tip model on yellow trips, export it and score requests with the exported versions.

    Writes the day-partitioned trips and their features to ``layer`` and logs the holdout metrics.
    """
    trips_table = DayTable.write(
        layer, f"{YELLOW.dataset}_partitioned", trips_df, YELLOW.pickup, "day"
    )
    split_df = with_holdout_split(
        filter_labelled(
            layer.replace_table("tip_features", extract_features(trips_table.read()))
        )
    )
    model = train(training_rows(split_df))
    eval_metrics = metrics(
        model.predict(split_df.filter(split_df[SPLIT] == EVAL))
    ).first()
    log.info(
        "version %d of %s on held-out trips: %s",
        version,
        model_name,
        eval_metrics.asDict(),
    )
    registry.export(model_name, version, model)
    return score_requests(
        deduplicate_requests(requests_df), registry.load_all(model_name)
    )
