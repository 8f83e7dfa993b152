"""License notices that differ in a few words."""

from tickwise.llm.licenses import NOTICES, license_mentions


def test_each_notice_gets_its_own_label_only(spark):
    around = "some words before {} and some words after"
    rows = [(i, around.format(notice)) for i, notice in enumerate(NOTICES)]
    rows += [(100 + i, around.format(notice.replace("the", "the said", 1))) for i, notice in enumerate(NOTICES)]  # one word more
    rows += [(200, "this work of ours has no license")]
    found = {r.doc_id: r.labels for r in license_mentions(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    labels = list(NOTICES.values())
    assert found == {**dict(enumerate(labels)), **{100 + i: label for i, label in enumerate(labels)}, 200: ""}
