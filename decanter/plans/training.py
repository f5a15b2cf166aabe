"""Train quality models on the labeled landing lines and publish them as PMML updates.

Linear and gamma models are fitted from sufficient statistics: each pass sums
per-partition (weighted) cross-product matrices, and only that 12 x 12 system
reaches the driver.  Trees, forests and networks are trained with Spark
ML and exported to PMML.  Every exported model is checked by scoring the lines
with the service's own scorer: the PMML must reproduce Spark ML's predictions.
"""

from __future__ import annotations

import hashlib
from xml.sax.saxutils import quoteattr

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.functions.pmml import FEATURE_FIELDS
from decanter.operators.scoring import score_with_models
from decanter.plans.service import record_lines
from decanter.session import model_topic
from decanter.sources import landing, messages
from decanter.sources.topics import write_messages

FEATURES = messages.FEATURES
TARGET = "quality"
HOLDOUT_SHARE = 0.2
MAX_CLASSES = 100  # distinct graded qualities a classifier is trained for


def labeled_lines(lines: DataFrame, data_type: str = "wine") -> DataFrame:
    """Accepted landing lines whose 12th field is a number, with that number as ``quality``."""
    return landing.read_records_csv(lines, data_type).filter(F.col("quality").isNotNull())


def _split(df: DataFrame) -> DataFrame:
    """Tag a stable hold-out share of lines by a hash of their position."""
    h = F.pmod(F.xxhash64("path", "line_no"), F.lit(1000))
    return df.withColumn("_holdout", h < F.lit(int(HOLDOUT_SHARE * 1000)))


# ---------------------------------------------------------------- least squares

def _means(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, int]:
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    return np.array([row[c] for c in cols], dtype=np.float64), int(row["n"])


def _partial_sums(shift: np.ndarray, coef: np.ndarray | None):
    """Per-partition ``X'WX``, ``X'Wy`` and smallest fitted mean, as one flat array.

    ``W`` is 1 for least squares (``coef`` None), else ``1 / mu^2`` with
    ``mu = X coef`` (the gamma weights).  Runs vectorised per Arrow batch.
    """
    p = len(shift) + 1

    def run(batches):
        xtx = np.zeros((p, p))
        xty = np.zeros(p)
        lowest = np.inf
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            cols = [batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) - m
                    for c, m in zip(FEATURES, shift)]
            x = np.column_stack([np.ones(n)] + cols)
            y = batch.column(TARGET).to_numpy(zero_copy_only=False).astype(np.float64)
            if coef is None:
                xw = x
            else:
                mu = x @ coef
                lowest = min(lowest, float(mu.min()))
                with np.errstate(divide="ignore"):
                    xw = x / (mu * mu)[:, None]
            xtx += xw.T @ x
            xty += xw.T @ y
        yield pa.RecordBatch.from_arrays(
            [pa.array([np.concatenate([xtx.ravel(), xty]).tolist()], type=pa.list_(pa.float64())),
             pa.array([lowest], type=pa.float64())], names=["v", "m"])
    return run


def _weighted_system(df: DataFrame, shift: np.ndarray, coef: np.ndarray | None = None):
    """``(X'WX, X'Wy, min mu)`` for X = [1, features - shift] in one distributed pass.

    Partitions produce partial sums; Spark adds them position by position, so
    only the (p x p + p) entries reach the driver, whatever the partition count.
    """
    p = len(shift) + 1
    parts = df.select(*FEATURES, TARGET).mapInArrow(_partial_sums(shift, coef), "v array<double>, m double")
    rows = (parts.select(F.posexplode("v").alias("i", "x"), "m").groupBy("i")
            .agg(F.sum("x").alias("x"), F.min("m").alias("m")).collect())
    flat = np.zeros(p * p + p)
    lowest = np.inf
    for r in rows:
        flat[r["i"]] = r["x"]
        if r["m"] is not None:
            lowest = min(lowest, r["m"])
    return flat[: p * p].reshape(p, p), flat[p * p:], lowest


def _to_raw(beta: np.ndarray, shift: np.ndarray) -> np.ndarray:
    out = beta.copy()
    out[0] = beta[0] - float(np.dot(beta[1:], shift))
    return out


def fit_ols(df: DataFrame) -> np.ndarray:
    """Least-squares coefficients ``[intercept, b_1 .. b_11]`` of quality on the features."""
    shift, _ = _means(df, FEATURES)
    a, b, _ = _weighted_system(df, shift)
    beta = np.linalg.lstsq(a, b, rcond=None)[0]
    return _to_raw(beta, shift)


def fit_gamma_identity(df: DataFrame, max_iter: int = 100, tol: float = 1e-12) -> np.ndarray:
    """Gamma GLM with identity link by iteratively reweighted least squares.

    With the identity link the working response is quality itself and the
    weights are ``1 / mu^2``.  Each iteration is one distributed pass that yields
    the weighted system and the smallest fitted mean; a step that would make a
    fitted mean non-positive is halved and the pass repeated.
    """
    shift, _ = _means(df, FEATURES)
    a, b, _ = _weighted_system(df, shift)
    beta = np.linalg.lstsq(a, b, rcond=None)[0]
    a, b, min_mu = _weighted_system(df, shift, beta)
    if min_mu <= 0:
        beta = np.zeros(len(FEATURES) + 1)
        beta[0] = df.agg(F.avg(TARGET)).first()[0]
        a, b, min_mu = _weighted_system(df, shift, beta)
    for _ in range(max_iter):
        step = np.linalg.lstsq(a, b, rcond=None)[0] - beta
        for _ in range(40):
            cand = beta + step
            na, nb, min_mu = _weighted_system(df, shift, cand)
            if min_mu > 0:
                break
            step = step / 2
        beta, a, b = cand, na, nb
        if np.max(np.abs(step)) <= tol * (1 + np.max(np.abs(beta))):
            break
    if np.max(np.abs(step)) > 1e-6 * (1 + np.max(np.abs(beta))):
        raise RuntimeError(f"the gamma fit has not converged in {max_iter} steps")
    return _to_raw(beta, shift)


def _terms_frame(spark: SparkSession, coef: np.ndarray) -> DataFrame:
    rows = [("intercept", float(coef[0]))] + [(f, float(c)) for f, c in zip(FEATURE_FIELDS, coef[1:])]
    return spark.createDataFrame(rows, "term string, coefficient double")


# ---------------------------------------------------------------- PMML writers

def _header(fields_xml: str, n_fields: int) -> str:
    return ('<?xml version="1.0" encoding="UTF-8"?>\n'
            '<PMML xmlns="http://www.dmg.org/PMML-4_3" version="4.3">\n'
            '<Header description="trained on landed lines"/>\n'
            f'<DataDictionary numberOfFields="{n_fields}">{fields_xml}</DataDictionary>\n')


def _continuous_fields(target_xml: str) -> str:
    return target_xml + "".join(
        f'<DataField name={quoteattr(f)} optype="continuous" dataType="double"/>' for f in FEATURE_FIELDS)


def _mining_schema() -> str:
    return ('<MiningSchema><MiningField name="quality" usageType="target"/>'
            + "".join(f"<MiningField name={quoteattr(f)}/>" for f in FEATURE_FIELDS) + "</MiningSchema>")


def regression_pmml(coef: np.ndarray) -> bytes:
    target = '<DataField name="quality" optype="continuous" dataType="double"/>'
    preds = "".join(f'<NumericPredictor name={quoteattr(f)} exponent="1" coefficient="{float(c)!r}"/>'
                    for f, c in zip(FEATURE_FIELDS, coef[1:]))
    body = (f'<RegressionModel functionName="regression">{_mining_schema()}'
            f'<RegressionTable intercept="{float(coef[0])!r}">{preds}</RegressionTable></RegressionModel>\n</PMML>\n')
    return (_header(_continuous_fields(target), 12) + body).encode("utf-8")


def gamma_pmml(coef: np.ndarray) -> bytes:
    target = '<DataField name="quality" optype="continuous" dataType="double"/>'
    params = '<Parameter name="p0" label="(intercept)"/>' + "".join(
        f'<Parameter name="p{i + 1}" label={quoteattr(f)}/>' for i, f in enumerate(FEATURE_FIELDS))
    covs = "".join(f"<Predictor name={quoteattr(f)}/>" for f in FEATURE_FIELDS)
    ppm = "".join(f'<PPCell value="1" predictorName={quoteattr(f)} parameterName="p{i + 1}"/>'
                  for i, f in enumerate(FEATURE_FIELDS))
    pm = "".join(f'<PCell parameterName="p{i}" df="1" beta="{float(c)!r}"/>' for i, c in enumerate(coef))
    body = ('<GeneralRegressionModel modelType="generalizedLinear" functionName="regression" '
            f'distribution="gamma" linkFunction="identity">{_mining_schema()}'
            f"<ParameterList>{params}</ParameterList><FactorList/><CovariateList>{covs}</CovariateList>"
            f"<PPMatrix>{ppm}</PPMatrix><ParamMatrix>{pm}</ParamMatrix></GeneralRegressionModel>\n</PMML>\n")
    return (_header(_continuous_fields(target), 12) + body).encode("utf-8")


def _class_target(labels: list[str]) -> str:
    values = "".join(f"<Value value={quoteattr(lab)}/>" for lab in labels)
    return f'<DataField name="quality" optype="categorical" dataType="string">{values}</DataField>'


def _output(labels: list[str]) -> str:
    return "<Output>" + "".join(
        f'<OutputField name={quoteattr(f"probability({lab})")} optype="continuous" dataType="double" '
        f'feature="probability" value={quoteattr(lab)}/>' for lab in labels) + "</Output>"


def _tree_nodes(node, labels: list[str], counter: list[int], predicate: str) -> str:
    """PMML nodes of a Spark ML tree node (read through its JVM object)."""
    counter[0] += 1
    nid = counter[0]
    stats = list(node.impurityStats().stats())
    total = sum(stats)
    best = int(np.argmax(stats)) if total > 0 else int(node.prediction())
    dist = "".join(f'<ScoreDistribution value={quoteattr(labels[k])} recordCount="{float(c)!r}"/>'
                   for k, c in enumerate(stats) if c > 0)
    head = f'<Node id="{nid}" score={quoteattr(labels[best])} recordCount="{float(total)!r}">{predicate}'
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        field = quoteattr(FEATURE_FIELDS[split.featureIndex()])
        thr = f"{float(split.threshold())!r}"
        left = _tree_nodes(node.leftChild(), labels, counter,
                           f'<SimplePredicate field={field} operator="lessOrEqual" value="{thr}"/>')
        right = _tree_nodes(node.rightChild(), labels, counter,
                            f'<SimplePredicate field={field} operator="greaterThan" value="{thr}"/>')
        return head + dist + left + right + "</Node>"
    return head + dist + "</Node>"


def _tree_model(java_tree, labels: list[str]) -> str:
    nodes = _tree_nodes(java_tree.rootNode(), labels, [0], "<True/>")
    return (f'<TreeModel functionName="classification" splitCharacteristic="binarySplit" '
            f'missingValueStrategy="nullPrediction">{_mining_schema()}{nodes}</TreeModel>')


def tree_pmml(model, labels: list[str]) -> bytes:
    inner = _tree_model(model._java_obj, labels)
    inner = inner.replace(_mining_schema(), _mining_schema() + _output(labels), 1)
    return (_header(_continuous_fields(_class_target(labels)), 12) + inner + "\n</PMML>\n").encode("utf-8")


def forest_pmml(model, labels: list[str]) -> bytes:
    segs = "".join(f'<Segment id="{i + 1}"><True/>{_tree_model(t._java_obj, labels)}</Segment>'
                   for i, t in enumerate(model.trees))
    body = (f'<MiningModel functionName="classification">{_mining_schema()}{_output(labels)}'
            f'<Segmentation multipleModelMethod="average">{segs}</Segmentation></MiningModel>')
    return (_header(_continuous_fields(_class_target(labels)), 12) + body + "\n</PMML>\n").encode("utf-8")


def mlp_pmml(model, layers: list[int], labels: list[str]) -> bytes:
    """A Spark ML perceptron as a PMML network: logistic hidden layers, softmax output.

    Spark stores each affine layer as its weight matrix (outputs x inputs,
    column-major) followed by its biases.
    """
    w = model.weights.toArray()
    pos = 0
    inputs = "".join(
        f'<NeuralInput id="0/{i + 1}"><DerivedField optype="continuous" dataType="double">'
        f"<FieldRef field={quoteattr(f)}/></DerivedField></NeuralInput>" for i, f in enumerate(FEATURE_FIELDS))
    prev_ids = [f"0/{i + 1}" for i in range(layers[0])]
    xml_layers = []
    for li in range(1, len(layers)):
        n_in, n_out = layers[li - 1], layers[li]
        mat = w[pos: pos + n_in * n_out].reshape((n_in, n_out))  # column-major (n_out x n_in) read as rows
        pos += n_in * n_out
        bias = w[pos: pos + n_out]
        pos += n_out
        ids = [f"{li}/{j + 1}" for j in range(n_out)]
        neurons = "".join(
            f'<Neuron id="{ids[j]}" bias="{float(bias[j])!r}">'
            + "".join(f'<Con from="{prev_ids[i]}" weight="{float(mat[i, j])!r}"/>' for i in range(n_in))
            + "</Neuron>" for j in range(n_out))
        last = li == len(layers) - 1
        attrs = ' activationFunction="identity" normalizationMethod="softmax"' if last else ""
        xml_layers.append(f'<NeuralLayer numberOfNeurons="{n_out}"{attrs}>{neurons}</NeuralLayer>')
        prev_ids = ids
    outputs = "".join(
        f'<NeuralOutput outputNeuron="{prev_ids[k]}"><DerivedField optype="categorical" dataType="string">'
        f'<NormDiscrete field="quality" value={quoteattr(lab)}/></DerivedField></NeuralOutput>'
        for k, lab in enumerate(labels))
    body = (f'<NeuralNetwork functionName="classification" activationFunction="logistic">{_mining_schema()}'
            f'{_output(labels)}<NeuralInputs numberOfInputs="{layers[0]}">{inputs}</NeuralInputs>'
            f'{"".join(xml_layers)}<NeuralOutputs numberOfOutputs="{len(labels)}">{outputs}</NeuralOutputs>'
            "</NeuralNetwork>")
    return (_header(_continuous_fields(_class_target(labels)), 12) + body + "\n</PMML>\n").encode("utf-8")


# ---------------------------------------------------------------- publishing

def publish_update(spark: SparkSession, name: str, data: bytes, target_path: str, data_type: str = "wine",
                   description: str = "", model_type: int = 1) -> DataFrame:
    """Publish one model update message to the model topic folder ``target_path``."""
    update = spark.createDataFrame(
        [(name, description, data_type, model_type, bytearray(data), None)],
        "name string, description string, data_type string, model_type int, data binary, location string")
    msgs = messages.encode_models(update).withColumn("key", F.lit(None).cast("binary"))
    write_messages(msgs, "wine-models", path=target_path)
    return update


def _fit_and_publish_linear(spark, tables_dir, fitter, writer, name, topic) -> DataFrame:
    lines = labeled_lines(record_lines(spark, tables_dir)).select(*FEATURES, TARGET).cache()
    coef = fitter(lines)
    publish_update(spark, name, writer(coef), topic or model_topic(spark))
    lines.unpersist()
    return _terms_frame(spark, coef)


def fit_linear_quality(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Least squares of graded quality on the eleven features, published as a regression update."""
    return _fit_and_publish_linear(spark, tables_dir, fit_ols, regression_pmml, "linear-quality", topic)


def fit_glm_quality(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Gamma GLM (identity link) of graded quality, published as a general regression update."""
    return _fit_and_publish_linear(spark, tables_dir, fit_gamma_identity, gamma_pmml, "glm-gamma-quality", topic)


def quality_classes(lines: DataFrame) -> list[float]:
    """The grades that the lines have; more than MAX_CLASSES are no class labels."""
    found = lines.select(TARGET).distinct().limit(MAX_CLASSES + 1).collect()
    if len(found) > MAX_CLASSES:
        raise ValueError(f"quality takes more than {MAX_CLASSES} values; not a class label")
    return sorted(r[0] for r in found)


def with_label(lines: DataFrame, classes: list[float]) -> DataFrame:
    """Lines with ``features`` as a vector and ``label``, the position of their grade."""
    index = F.array_position(F.array(*[F.lit(q) for q in classes]), F.col(TARGET)) - 1
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(lines.withColumn("label", index.cast("double")))


def fit_classifier(train: DataFrame, family: str, classes: list[float], seed: int = 7):
    """A Spark ML model of labeled lines, and the same as PMML."""
    labels = [f"{q:g}" for q in classes]
    if family == "tree":
        model = DecisionTreeClassifier(maxDepth=5, seed=seed).fit(train)
        return model, tree_pmml(model, labels)
    if family == "mining":
        model = RandomForestClassifier(numTrees=10, maxDepth=5, seed=seed).fit(train)
        return model, forest_pmml(model, labels)
    layers = [len(FEATURES), 10, 20, len(classes)]
    model = MultilayerPerceptronClassifier(layers=layers, maxIter=200, seed=seed).fit(train)
    return model, mlp_pmml(model, layers, labels)


def quality_model(lines: DataFrame, kind: str) -> bytes:
    """PMML of a model of graded quality that has learned from all the lines."""
    if kind == "linear":
        return regression_pmml(fit_ols(lines))
    if kind == "glm":
        return gamma_pmml(fit_gamma_identity(lines))
    classes = quality_classes(lines)
    return fit_classifier(with_label(lines, classes), {"forest": "mining", "mlp": "neural_network"}.get(kind, kind), classes)[1]


def _classifier_job(spark: SparkSession, tables_dir: str, family: str, topic: str | None, seed: int = 7) -> DataFrame:
    lines = _split(labeled_lines(record_lines(spark, tables_dir))).cache()
    classes = quality_classes(lines)
    data = with_label(lines, classes)
    model, pmml = fit_classifier(data.filter(~F.col("_holdout")), family, classes, seed)
    name = f"{family}-quality"
    publish_update(spark, name, pmml, topic or model_topic(spark))
    # Round trip: the published PMML, scored by the service, against Spark ML's predictions.
    sha = hashlib.sha256(pmml).hexdigest()
    payload = spark.createDataFrame([(sha, 1, bytearray(pmml))], "model_sha256 string, model_type int, data binary")
    predicted = model.transform(data).select(*FEATURES, TARGET, "_holdout", "prediction")
    predicted = predicted.withColumn("model_sha256", F.lit(sha)).withColumn("model_type", F.lit(1))
    scored = score_with_models(predicted, payload)
    spark_label = F.element_at(F.array(*[F.lit(q) for q in classes]), F.col("prediction").cast("int") + 1)
    summary = scored.groupBy().agg(
        F.count(F.when(~F.col("_holdout"), 1)).alias("train_rows"),
        F.count(F.when(F.col("_holdout"), 1)).alias("holdout_rows"),
        F.avg(F.when(~F.col("_holdout"), (F.col("score") == F.col(TARGET)).cast("double"))).alias("train_accuracy"),
        F.avg(F.when(F.col("_holdout"), (F.col("score") == F.col(TARGET)).cast("double"))).alias("holdout_accuracy"),
        F.avg((F.col("score") == spark_label).cast("double")).alias("agreement"),
    )
    return summary.select(
        F.lit(name).alias("name"), F.lit(family).alias("family"), F.lit(len(classes)).alias("classes"),
        "train_rows", "holdout_rows", "train_accuracy", "holdout_accuracy", "agreement",
        F.lit(hashlib.sha256(pmml).hexdigest()).alias("model_sha256"))


def fit_tree_quality(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """A depth-5 decision tree classifier of quality, published as a PMML tree update."""
    return _classifier_job(spark, tables_dir, "tree", topic)


def fit_forest_quality(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """A random forest of ten depth-5 trees, published as a PMML update averaging its trees."""
    return _classifier_job(spark, tables_dir, "mining", topic)


def fit_mlp_quality(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """An 11-10-20-k perceptron classifier, published as a PMML neural network update."""
    return _classifier_job(spark, tables_dir, "neural_network", topic)
