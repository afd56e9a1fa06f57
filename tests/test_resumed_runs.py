"""Chains of resumed runs, and batches for parallel workers, on hand-worked rows."""
from seqframe.plans import tokens
from seqframe.plans.reviews import shuffled_batches
from tests.conftest import tables


def test_workers_get_equally_many_full_batches(spark):
    d = tables("sf0.01")
    rows = tokens.worker_epoch_batches(spark, d).collect()
    places = {(r["epoch"], r["batch_id"], r["position"]): r["review_id"] for r in shuffled_batches(spark, d).collect()}
    for epoch in (1, 2):
        own = [r for r in rows if r["epoch"] == epoch]
        steps = {w: sorted(r["step"] for r in own if r["worker"] == w) for w in range(4)}
        assert steps[0] and all(s == list(range(len(steps[0]))) for s in steps.values())
        for r in own:
            batch = 4 * r["step"] + r["worker"]
            assert list(r["review_ids"]) == [places[epoch, batch, i] for i in range(12)]
            assert all(len(r[c]) == 12 for c in ("labels", "input_ids", "attention_mask"))
        assert 0 <= sum(1 for e, _, _ in places if e == epoch) - 12 * len(own) <= 47
