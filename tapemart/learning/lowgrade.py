"""Classifier that predicts a low-grade company rating from a filing's financial figures alone."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp

from tapemart.analytics.filings import QUARTER_KEY
from tapemart.learning.linear import LinearModel
from tapemart.plans.gold import with_company_version

# Ratios make large and small companies comparable. They are clipped so that a single outlier
# cannot dominate the fit, and indicator features mark undefined ratios.
FEATURES = {
    "leverage": "if(assets > 0, greatest(0, least(liabilities / assets, 3)), 0)",
    "net_margin": "if(revenue > 0, greatest(-1, least(earnings / revenue, 1)), 0)",
    "return_on_assets": "if(assets > 0, greatest(-1, least(earnings / assets, 1)), 0)",
    "no_assets": "double(assets <= 0)",
    "no_revenue": "double(revenue <= 0)",
}

# A small penalty keeps the weights finite when the two classes are perfectly separable.
_REGULARIZATION = 1e-3


def build_labelled_filings(quarterly: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Compute features for each quarterly filing, labelled with the company's rating as of its posting time."""
    feature_exprs = [f"{expression} AS {name}" for name, expression in FEATURES.items()]
    labelled = with_company_version(quarterly, dim_company, "is_lowgrade")
    return labelled.selectExpr(*QUARTER_KEY, "is_lowgrade", *feature_exprs)


def fit_lowgrade(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression. If either class is missing, the model always scores 0.5."""
    if examples.select("is_lowgrade").distinct().count() < 2:
        return LinearModel(0.0, {})
    estimator = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4)
    return LinearModel.fit(estimator, examples, list(FEATURES), "is_lowgrade")


def score_lowgrade(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Score each example with the predicted probability that its company is low grade."""
    return examples.select(
        *QUARTER_KEY, "is_lowgrade", (1 / (1 + exp(-model.prediction()))).alias("score")
    )
