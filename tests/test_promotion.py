"""Candidates are promoted only if they reproduce their verification rows."""

from decanter.functions.models import load_model
from decanter.functions.verification import failed_rows
from decanter.plans.promotion import promote_candidates
from models_for_tests import LIN_A, forest


def with_rows(model, rows, attributes=""):
    """A model with a ModelVerification made up for the test; rows are (alcohol, quality)."""
    cells = "".join(f"<row><volatile_acidity>0</volatile_acidity><sulphates>0</sulphates><alcohol>{a}</alcohol>"
                    f"<quality>{q}</quality></row>" for a, q in rows)
    fields = "".join(f'<VerificationField field="{f}" column="{f.replace(" ", "_")}"/>'
                     for f in ("volatile acidity", "sulphates", "alcohol"))
    check = (f'<ModelVerification><VerificationFields>{fields}<VerificationField field="quality" column="quality" {attributes}/>'
             f"</VerificationFields><InlineTable>{cells}</InlineTable></ModelVerification>").encode()
    end = model.rindex(b"</", 0, model.rindex(b"</PMML>"))
    return model[:end] + check + model[end:]


def failures(data):
    return failed_rows(load_model(1, data), data)


def test_numbers_and_labels():
    # LIN_A gives 3 + alcohol / 4.
    assert failures(LIN_A) == 0
    assert failures(with_rows(LIN_A, [(4, 4), (8, 5), (-12, 0)])) == 0
    assert failures(with_rows(LIN_A, [(4, 4.01), (8, 5), (4, "x")])) == 2
    assert failures(with_rows(LIN_A, [(4, 4.01), (8, 6)], 'precision="1E-02"')) == 1
    assert failures(with_rows(LIN_A, [(-12.004, 0)], 'zeroThreshold="0.01"')) == 0
    # Verification that names no target, or no usable limits, reproduces nothing and stops nothing.
    for attributes in ('precision="abc"', 'zeroThreshold=""'):
        assert failures(with_rows(LIN_A, [(4, 4), (8, 5)], attributes)) == 2
    assert failures(with_rows(LIN_A, [(4, 4)]).replace(b'VerificationField field="quality"', b'VerificationField field="pH"')) == 1
    trees = forest([(3, 1), (3, 1)])
    assert failures(with_rows(trees, [(9, 5)])) == 0 and failures(with_rows(trees, [(9, 6), (9, 5)])) == 1


def test_newest_sound_candidate_of_each_key_is_in_force(spark, small):
    rows = promote_candidates(spark, small).collect()
    assert {r["status"] for r in rows} > {"ok", "verification_failed", "load_failed"}
    newest = {}
    for r in rows:
        assert (r["failed_rows"] is None) == (r["status"] not in ("ok", "verification_failed"))
        assert (r["family"] is not None) == (r["status"] == "ok")
        if r["status"] == "ok":
            newest[r["data_type"]] = max(newest.get(r["data_type"], (r["ts"], -1, -1)), (r["ts"], r["partition"], r["offset"]))
    assert {(r["data_type"], (r["ts"], r["partition"], r["offset"])) for r in rows if r["in_force"]} == set(newest.items())
