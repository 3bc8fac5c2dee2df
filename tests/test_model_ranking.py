"""Tree models must rank frauds well above what a single feature does."""

from concurrent.futures import ThreadPoolExecutor

from compare import sf_dir
from fraudscope.operators.features import TEMPORAL_FEATURES
from fraudscope.operators.metrics import roc_auc
from fraudscope.operators.models import BOOSTED_TEMPORAL, FOREST_TEMPORAL, fit_model
from fraudscope.plans import preparation

ONLINE_ALONE = 0.65  # area under the ROC curve of the online flag


def test_tree_models_beat_the_online_flag(spark):
    rows = preparation.split_temporal(spark, sf_dir("sf0.1")).coalesce(8).cache()
    train, later = (rows.where(f"split = '{part}'").cache() for part in ("train", "test"))

    def area(spec):
        return roc_auc(fit_model(spec, train, TEMPORAL_FEATURES).transform(later)).first()["roc_auc"]

    with ThreadPoolExecutor(2) as pool:
        areas = list(pool.map(area, (FOREST_TEMPORAL, BOOSTED_TEMPORAL)))
    for table in (rows, train, later):
        table.unpersist()
    assert min(areas) > ONLINE_ALONE + 0.02, areas
