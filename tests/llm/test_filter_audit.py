"""The audit of filters against applying them one after the other."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from llm.conftest import ODD_TEXTS
from tallyframe.llm.filter_audit import audit_filters

LABELS = "doc_id long, quality int, toxic int"


def failures(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), text in seen)
        out[i] = {f for f, failed in zip("ABCDE", fails) if failed}
        seen.add(text)
    return out


def one_after_the_other(fails, parts, good, toxic):
    rows, credit = {}, Counter()
    for part in set(parts.values()):
        own = [i for i in fails if parts[i] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order):
                taken = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                credit[part, f] += len(taken)
                failing = [i for i in own if f in fails[i]]
                only = sum(fails[i] == {f} for i in own)
                rows[part, "".join(order), step + 1] = len(left), len(taken), len(failing) - len(taken), only, len(good & set(taken)), len(toxic & set(taken))
    return {k: (*v, credit[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_audit_equals_applying_the_filters(spark, documents, prose):
    long = [prose(i, 250) for i in range(12)]
    texts = [*ODD_TEXTS, *long, *(f"{t} #" for t in long[:6]), *(t.upper() for t in long[:4]), *(f"{t} " * 3 for t in long[:5]), *long[:7], "", "x"]
    parts = {i: ["", "web", "news"][i % 3] for i in range(len(texts))}
    part = F.when(F.col("doc_id") % 3 == 1, "web").when(F.col("doc_id") % 3 == 2, "news")  # NULL is the part without a name
    docs = documents(texts).withColumn("source", part).withColumn("part", F.lit(1)).withColumn("fails", F.lit("clash")).repartition(4)
    good, toxic = set(range(0, len(texts), 2)), set(range(0, len(texts), 5))
    labels = [(i, int(i in good), int(i in toxic)) for i in range(len(texts)) if i % 7] + [(i, None, 1) for i in toxic if not i % 7] + [(3, 0, None), (None, 1, 1)]
    good = {i for i in good if i % 7}
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, spark.createDataFrame(labels, LABELS)).collect()}
    assert found == one_after_the_other(failures(texts), parts, good, toxic)


def test_no_documents_and_no_labels(spark, documents):
    none = spark.createDataFrame([], LABELS)
    assert audit_filters(documents([]), none).count() == 0
    rows = audit_filters(documents([(1, "a"), (1, "a"), (None, "a")]), none).where("filter_order = 'EABCD' AND step = 1").collect()
    assert [(r.kept, r.removed, r.good_lost) for r in rows] == [(1, 2, 0)]
