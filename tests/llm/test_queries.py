import re

from tillstar.llm import queries


def test_personal_data_is_counted_by_kind(documents, spark, scratch):
    # Made-up addresses and numbers for the test.
    rows = [(1, "a@b.example c@d.example 10.0.0.1"), (2, "4111 1111 1111 1111 or +1 555 010 0199 or +1 555 010 0198"),
            (3, None), (4, f"{'0' * 5000}.0.0.1 1.2.3.4 300.1.1.1"), (5, "")]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    found = queries.personal_data(spark, scratch).select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "spans").collect()
    assert sorted(tuple(r)[:5] for r in found) == [(1, 2, 1, 0, 0), (2, 0, 0, 1, 2), (3, 0, 0, 0, 0), (4, 0, 2, 0, 0), (5, 0, 0, 0, 0)]
    for r in found:
        kinds = re.findall("[a-z]+", r.spans)
        assert [kinds.count(kind) for kind in ("email", "ip", "card", "phone")] == list(r)[1:5]
