"""Survey choices: regional merging, placeholders, numbering and step order."""

from __future__ import annotations

from builders import frame
from campaign_analytics.operators import surveys

# Made-up survey options for the test.
OPTIONS = [
    (1, 10, "Mug", None), (1, 11, "Mug", "MUG-CA"), (1, 12, "Hat", "x-SURPRISE"), (1, 13, "Hat", "HAT-US"),
    (1, 14, "Choose For Me", "CFM"), (1, 15, "mug", "MUG-2"), (1, 16, "Mystery gift", "MYS"),
    (1, 17, None, "ANON"), (2, 20, "Mug", "MUG-US"), (3, 30, "Pen", None), (1, 18, " choose for me", "C2"),
]


def options(spark, survey_id=7):
    return frame(spark, "survey_options", [
        dict(id=survey_id, question_id=q, option_id=o, name=n, sku=s) for q, o, n, s in OPTIONS
    ] + [dict(id=8, question_id=1, option_id=99, name="Mug", sku="OTHER")])


def test_survey_choices(spark):
    rows = [tuple(r) for r in surveys.survey_choices(options(spark), 7).collect()]
    assert rows == [
        ("Mug", 1, 10, "MUG-CA", 0),
        ("mug", 1, 15, "MUG-2", 1),
        ("Mystery gift", 1, 16, "MYS", 2),
        (" choose for me", 1, 18, "C2", 3),
        ("Mug", 2, 20, "MUG-US", 0),
        ("Pen", 3, 30, None, 0),
    ]


def test_drop_mystery(spark):
    values = [r["value"] for r in surveys.survey_choices(options(spark), 7, drop_mystery=True).collect()]
    assert "Mystery gift" not in values and len(values) == 5


def test_all_surveys_equal_each_survey(spark):
    opts = options(spark)
    every = surveys.survey_choices_all(opts)
    for sid in (7, 8):
        one = sorted(tuple(r) for r in surveys.survey_choices(opts, sid).collect())
        part = sorted(tuple(r)[1:] for r in every.where(f"survey_id = {sid}").collect())
        assert one == part


def test_placeholders_have_reasons(spark):
    merged = surveys.collapse_regional_options(surveys.options_for_survey(options(spark), 7))
    reasons = {r["value"]: r["reason"] for r in surveys.placeholder_options(merged).collect()}
    assert reasons == {"Hat": "surprise_sku", "Choose For Me": "choose_for_me"}
