"""Search of a small catalogue, made up for the test."""

from __future__ import annotations

import math

from seed import AS_OF, rows
from shopflow.operators.search import search_products


def test_words_match_without_case_and_accents(spark):
    texts = [("Crème tart", None, "tart, TART"), ("Tarte", "Creme", None), ("Jam", None, None), (None, None, None)]
    products = rows(spark, "products", [(n, None, name, brand, None, text, AS_OF) for n, (name, brand, text) in enumerate(texts)])
    searches = [(n, None, text, 0, AS_OF) for n, text in enumerate(["creme TART", "Tart crème tart", "CREME", "Crème", "scone", "!?", "", None])]
    got = {(r["query_text"], r["rank"]): (r["product_id"], r["score"]) for r in search_products(rows(spark, "search_logs", searches), products).collect()}
    part = lambda holders, times, length: math.log(1 + (4 - holders + 0.5) / (holders + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * length / (7 / 4))
    long, short = round(part(2, 1, 4) + part(1, 3, 4), 6), round(part(2, 1, 2), 6)
    both = {(text, rank): found for text in ("creme TART", "Tart crème tart") for rank, found in ((1, (0, long)), (2, (1, short)))}
    assert got == both | {("CREME", 1): (1, short), ("CREME", 2): (0, round(part(2, 1, 4), 6))}
