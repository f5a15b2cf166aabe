"""Contests between model files and the model in force, with linear models whose errors are known."""

import datetime as dt

import pytest

from decanter.plans import service, training
from decanter.plans.challenge import challenge, challenge_current_model, compete, contenders
from decanter.plans.service import raw_models, record_lines
from decanter.sources import messages
from decanter.sources.landing import read_records_csv
from decanter.sources.topics import read_topic
from models_for_tests import LIN_A

DAY = dt.datetime(2026, 3, 2)


def model(intercept):
    """Scores intercept + alcohol / 4."""
    return LIN_A.replace(b'intercept="3"', f'intercept="{intercept}"'.encode())


def lines(spark, qualities):
    """Graded lines of wines with alcohol 4."""
    rows = [("f", i, ";".join(["0"] * 10 + ["4"] + [str(q)])) for i, q in enumerate(qualities)]
    return spark.createDataFrame(rows + [("f", 99, "bad line"), ("f", 98, ";".join(["1"] * 11))],
                                 "path string, line_no long, line string")


def files(spark, entries):
    rows = [(f"file:/srv/model-drop/{path}", DAY + dt.timedelta(days=day), len(data), data) for path, day, data in entries]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def updates(spark, intercept):
    rows = [(0, 1, DAY, "now", "", "wine", 1, model(intercept), None)] if intercept else []
    schema = ("partition int, offset long, ts timestamp, name string, description string, data_type string, "
              "model_type int, data binary, location string")
    return service.registry.validate_models(spark.createDataFrame(rows, schema))


DROP = [("a/old.pmml", 0, model(2)), ("a/new.pmml", 1, model(5)), ("a/broken.pmml", 2, b"<PMML"), ("b/x.pmml", 0, model(3)),
        ("b/sub/best.pmml", 3, model(2)), ("c/x.pmml", 0, model(3)), ("d/none.txt", 0, b"")]


def rows(frame):
    return {r.contender.removeprefix("file:/srv/model-drop/"): (r.n, r.rmse, r.wins) for r in frame.collect()}


def test_the_best_file_is_published_once(spark, tmp_path):
    topic = str(tmp_path / "topic")
    graded = lines(spark, [4, 4, 6])  # the model with intercept 3 scores 4
    error = (4 / 3) ** 0.5
    got = challenge(graded, files(spark, DROP), updates(spark, 1), topic)
    assert rows(got) == {"a/new.pmml": (3, pytest.approx((8 / 3) ** 0.5), False), "b/x.pmml": (3, pytest.approx(error), True),
                         "c/x.pmml": (3, pytest.approx(error), False), "current": (3, pytest.approx(8**0.5), False)}
    published = messages.decode_models(read_topic(spark, topic))
    assert [(r.name, r.data_type, bytes(r.data)) for r in published.collect()] == [("x", "wine", model(3))]
    # The winner is now the current model and wins the tie, so nothing more is published.
    again = challenge(graded, files(spark, DROP), service.registry.validate_models(published), topic)
    assert rows(again)["current"] == (3, pytest.approx(error), True)
    assert read_topic(spark, topic).count() == 1


def test_no_lines_no_models(spark, tmp_path):
    topic = str(tmp_path / "topic")
    assert rows(challenge(lines(spark, []), files(spark, DROP), updates(spark, None), topic)) == {
        name: (0, None, False) for name in ("a/new.pmml", "b/x.pmml", "c/x.pmml")}
    assert challenge(lines(spark, [4]), files(spark, []), updates(spark, None), topic).count() == 0
    assert not (tmp_path / "topic").exists()


def test_models_beyond_the_broadcast_bound_take_more_passes(spark):
    rivals = contenders(files(spark, DROP), updates(spark, 1), "wine")
    graded = read_records_csv(lines(spark, [4, 6]))
    assert rows(compete(graded, rivals, broadcast_bytes=1)) == rows(compete(graded, rivals))


def test_current_model_scores_as_in_its_evaluation(spark, small, tmp_path):
    got = {r.contender: r for r in challenge_current_model(spark, small, topic=str(tmp_path / "t")).collect()}
    want = service.evaluate_models(spark, small).first()
    assert (got["current"].n, got["current"].family) == (want.n, want.family)
    assert got["current"].rmse == pytest.approx(want.rmse)
    best = min((r.rmse, r.contender != "current", r.contender) for r in got.values() if r.rmse is not None)
    assert [r.contender for r in got.values() if r.wins] == [best[2]]


def test_a_fitted_model_comes_into_force(spark, small, tmp_path):
    """The topic that the caller names gets the model, and whoever reads it finds it as the newest of wine."""
    topic = str(tmp_path / "topic")
    raw_models(spark, small).write.parquet(topic)
    fitted = {r.term: r.coefficient for r in training.fit_linear_quality(spark, small, topic).collect()}
    val = service.registry.validate_models(messages.decode_models(read_topic(spark, topic)))
    current = service.registry.current_models(val).filter("data_type = 'wine'").first()
    assert (current.name, current.family) == ("linear-quality", "regression")
    scored = service.score_lines(record_lines(spark, small), val).filter("quality is not null").limit(20).collect()
    names = {term: term.replace(" ", "_").lower() for term in fitted if term != "intercept"}
    for r in scored:
        assert r.score == pytest.approx(fitted["intercept"] + sum(fitted[t] * r[c] for t, c in names.items()))
