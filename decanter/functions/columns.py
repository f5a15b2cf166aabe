"""Small models as Spark expressions, so that scoring with them needs no Python.

The terms are added up in the order in which the NumPy scorers add them, so both give the
same doubles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from decanter.functions.pmml import GeneralRegressionScorer, RegressionScorer, TreeScorer
from decanter.functions.wire import RECORD_FEATURES

#: Comparisons of a tree's predicates, by the scorer's codes; the first two always and never hold.
_HOLDS = [lambda x, t: F.lit(True), lambda x, t: F.lit(False), lambda x, t: x == t, lambda x, t: x != t,
          lambda x, t: x < t, lambda x, t: x <= t, lambda x, t: x > t, lambda x, t: x >= t]


def size(model) -> int | None:
    """How many terms or nodes the model's expression has; None if it can't be written as one."""
    if isinstance(model, RegressionScorer):
        return 1 + len(model.terms)
    if isinstance(model, GeneralRegressionScorer):
        return sum(1 + len(cells) for _, cells in model.params)
    return len(model.op) if isinstance(model, TreeScorer) else None


def score(model) -> Column:
    """The model's score of the feature columns; null if one that it reads is NaN or infinite."""
    x = [F.col(name) for name in RECORD_FEATURES]
    if isinstance(model, TreeScorer):
        out = F.when(_predicate(model, 0, x), _node(model, 0, x))
    elif isinstance(model, RegressionScorer):
        out = reduce(lambda total, term: total + F.lit(term[1]) * _power(x[term[0]], term[2]), model.terms,
                     F.lit(float(model.intercept)))
    else:
        out = reduce(lambda total, param: total + reduce(lambda term, cell: term * _power(x[cell[0]], cell[1]), param[1],
                                                         F.lit(float(param[0]))), model.params, F.lit(0.0))
    finite = reduce(lambda a, b: a & b, [F.abs(x[i]) < F.lit(float("inf")) for i in model.fields], F.lit(True))
    return F.when(finite, out)


def _power(x: Column, exponent: float) -> Column:
    return x if exponent == 1.0 else F.pow(x, F.lit(float(exponent)))


def _predicate(tree: TreeScorer, node: int, x: list[Column]) -> Column:
    return _HOLDS[tree.op[node]](x[tree.feat[node]], F.lit(float(tree.thr[node])))


def _node(tree: TreeScorer, node: int, x: list[Column]) -> Column:
    """The prediction below a node whose predicate holds: that of the first child whose own does."""
    if tree.classifier:
        label = tree.node_label[node]
        own = float(tree.label_values[label]) if label >= 0 else None
    else:
        own = None if tree.node_score[node] != tree.node_score[node] else float(tree.node_score[node])
    own = F.lit(own).cast("double")
    children = [int(child) for child in tree.kids[node] if child >= 0]
    if not children:
        return own
    out = F
    for child in children:
        out = out.when(_predicate(tree, child, x), _node(tree, child, x))
    return out.otherwise(own if tree.return_last else F.lit(None).cast("double"))
