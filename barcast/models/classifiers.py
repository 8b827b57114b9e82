"""Registry of supported classifiers, defined as MLlib estimators."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml import classification as mllib

from barcast.models.boosting import fit_boosted
from barcast.models.examples import Examples
from barcast.models.forest import fit_forest, fit_tree
from barcast.models.logistic import fit_logistic
from barcast.models.network import fit_network
from barcast.schemas import SEED


@dataclass(frozen=True)
class Classifier:
    """An estimator factory and its training options.

    ``build`` creates a new estimator from the training row count and the feature count. ``scaled``
    standardizes the inputs, and ``balanced`` gives both classes the same total weight. If set,
    ``solver`` replaces the estimator's own ``fit``: it trains with the estimator's params and
    returns either an MLlib model or an intercept and weights.
    """

    build: Callable[[int, int], Estimator]
    scaled: bool = False
    balanced: bool = False
    solver: (
        Callable[[Estimator, Examples], Model | tuple[float, list[float]]] | None
    ) = None


def _linear_factory(
    estimator_cls: type[Estimator], **params
) -> Callable[[int, int], Estimator]:
    """Return a factory for a linear estimator with an L2 penalty of 1/n.

    MLlib averages the loss, so this is equivalent to adding half the squared norm to the total loss.
    """
    return lambda n_rows, _: estimator_cls(
        regParam=1 / n_rows, standardization=False, **params
    )


def _tree_factory(
    estimator_cls: type[Estimator], **params
) -> Callable[[int, int], Estimator]:
    return lambda *_: estimator_cls(seed=SEED, **params)


def _network_factory(*hidden_sizes: int, **params) -> Callable[[int, int], Estimator]:
    return lambda _, n_features: mllib.MultilayerPerceptronClassifier(
        layers=[n_features, *hidden_sizes, 2], seed=SEED, **params
    )


# Order is the tie-breaker in model comparison: on equal accuracy, the earlier entry is selected.
CLASSIFIERS = {
    "logistic": Classifier(
        _linear_factory(mllib.LogisticRegression, maxIter=400),
        scaled=True,
        balanced=True,
        solver=fit_logistic,
    ),
    "decision_tree": Classifier(
        _tree_factory(mllib.DecisionTreeClassifier, maxDepth=8), solver=fit_tree
    ),
    "random_forest": Classifier(
        _tree_factory(
            mllib.RandomForestClassifier,
            numTrees=120,
            maxDepth=10,
            featureSubsetStrategy="sqrt",
        ),
        balanced=True,
        solver=fit_forest,
    ),
    "gradient_boosting": Classifier(
        _tree_factory(mllib.GBTClassifier, maxIter=100, maxDepth=3, stepSize=0.1),
        solver=fit_boosted,
    ),
    "linear_svm": Classifier(
        _linear_factory(mllib.LinearSVC, maxIter=1000, tol=1e-4), scaled=True
    ),
    "mlp": Classifier(
        _network_factory(64, 32, maxIter=200, tol=1e-4), scaled=True, solver=fit_network
    ),
    "boosted_deep": Classifier(
        _tree_factory(
            mllib.GBTClassifier, maxIter=200, maxDepth=6, stepSize=0.05, maxBins=256
        ),
        solver=fit_boosted,
    ),
    "boosted_light": Classifier(
        _tree_factory(
            mllib.GBTClassifier,
            maxIter=200,
            maxDepth=5,
            stepSize=0.1,
            maxBins=255,
            minInstancesPerNode=20,
        ),
        solver=fit_boosted,
    ),
}
