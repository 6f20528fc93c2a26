"""Line-frequency rules against plain Python."""

import os
import re
from collections import Counter, defaultdict

from clicklens.llm.lines import judged_documents, line_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs):
    """doc_id, host and text triples judged one by one."""
    texts, common = defaultdict(set), Counter()
    lines_of = lambda t: [WORD.findall(x.lower()) for x in t.split("\n") if WORD.search(x)]
    for _, host, text in docs:
        if text not in texts[host]:
            texts[host].add(text)
            common.update({(host, tuple(x)) for x in lines_of(text)})
    for key, host, text in docs:
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
        gone = sum(len(x) for x in lines_of(text) if common[host, tuple(x)] >= 10)
        left = len(words) - gone
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        yield (
            key, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed, not failed and not (gone and (left < 50 or left < 0.5 * len(words))), gone,
        )


def test_documents(spark, data_dir):
    for size in ("sf0.001", "odd"):
        base = os.path.join(data_dir, size)
        docs = [(r.doc_id, r.source, r.text or "") for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
        assert sorted(map(tuple, judged_documents(spark, base).collect())) == sorted(expected(docs))


def test_boilerplate_of_large_hosts(spark):
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(55))
    notice = " ".join(f"notice{j}" for j in range(60))
    docs = [(i, "large", f"{own(i)}\n{notice}" if i < 12 else own(i)) for i in range(400)]
    rows = line_rules(spark.createDataFrame(docs, "doc_id long, source string, text string")).collect()
    assert {r.doc_id for r in rows if not r.kept} == set(range(12))
    assert {r.n_boilerplate_words for r in rows if r.doc_id < 12} == {60}


def test_boilerplate_depletes(spark):
    own = lambda i, n: " ".join(f"w{i}x{j}" for j in range(n))
    notice = "Our  shop is OPEN daily " + " ".join(map(str, range(60)))
    docs = [(i, "a", f"{own(i, 100)}\n{notice}") for i in range(12)]  # keeps 100 of 165 words
    docs += [(20, "a", f"{own(20, 55)}\n{notice.lower()}"), (21, "b", f"{own(21, 55)}\n{notice}"), (22, None, own(22, 60))]
    docs += [(30 + i, None, f"copied {own(0, 80)}") for i in range(40)] + [(80, "a", None), (81, "a", "\n \n"), (82, "a", "\xa0x\x1fy")]
    frame = spark.createDataFrame([(*d, "extra", 1) for d in docs], "doc_id long, source string, text string, kept string, n_words int")
    rows = line_rules(frame).collect()
    assert sorted(map(tuple, rows)) == sorted(expected([(k, h, t or "") for k, h, t in docs]))
    kept = {r.doc_id for r in rows if r.kept}
    assert 20 not in kept and {0, 21, 22, 30, 69} <= kept
    assert line_rules(frame.limit(0)).count() == 0
