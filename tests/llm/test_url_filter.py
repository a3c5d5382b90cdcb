import random
import re
from collections import defaultdict

from nightjar.llm import url_filter

RULES = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow", ("net", "/es/"): "block",
         ("net", "/fr/"): "block"}


def ruled(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for (h, p), v in RULES.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def judge(spark, urls, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.filter_urls(pages, **options).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls)))
    return {r.page_id: r for r in rows}


def test_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://A.Example.COM/en/x?q=://b", "https://www.example.com/en/", "http://example.com/en",
            "http://x.net/es/1", "http://net/fr/", "http://anet/fr/", "http://example.com", "ftp://h/é\n/b#c", "http://x.www.example.com/en/a",
            "http://b.com?x=/en/", "http://É.com/"]
    rows = judge(spark, urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = ruled(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule), url
        assert rows[i].verdict == verdict if verdict else rows[i].verdict in ("allow", "block")


def test_templates_follow_the_labels_of_their_pages(spark):
    # On this host pages under /ads/ are blocked by a rule for most, but not all, of their paths.
    rules = (url_filter.Rule("block", "h", "/ads/1"), url_filter.Rule("allow", "h", "/news/1"))
    urls = [f"http://h/ads/{100 + i}" for i in range(90)] + ["http://h/ads/900"] + [f"http://h/news/{100 + i}" for i in range(90)]
    urls += ["http://h/news/900", "http://h/other", "http://elsewhere/ads/900"]
    rows = judge(spark, urls, rules=rules)
    assert [rows[i].verdict for i in (90, 181, 182, 183)] == ["block", "allow", "allow", "allow"]
    assert rows[90].template == "/ads/*"


def test_nodes_with_many_children_are_generalised(spark):
    rows = judge(spark, [f"http://h/u/name{'abcdefghij'[i // 10]}{'abcdefghij'[i % 10]}/home" for i in range(100)] + ["http://h/about/us"])
    assert rows[0].template == "/u/*/home" and rows[100].template == "/about/us"


def test_pages_without_labels_are_not_blocked_for_their_siblings(spark):
    names = [a + b for a in "abcdefghij" for b in "klmnopqrst"]
    for children in (20, 100):
        urls = [f"http://x.net/to-{name}/123" for name in names[:children]] + [f"http://x.net/es/{i}" for i in range(40)]
        rows = judge(spark, urls)
        assert [rows[i].verdict for i in range(len(urls))] == ["allow"] * children + ["block"] * 40
    # Rare branches that are all blocked say nothing about one without labels.
    rows = judge(spark, [f"http://h/x/a{name}" for name in names[:40]] + ["http://h/x/other"], rules=(url_filter.Rule("block", "h", "/x/a"),))
    assert rows[40].verdict == "allow"


NAMES = [a + b for a in "abcdefghijklmnop" for b in "klmnopqrstuvwxyz"]


def test_mirrors_of_a_blocked_branch_are_blocked(spark):
    rules = (url_filter.Rule("block", "h", "/bad/"), url_filter.Rule("allow", "h", "/good/"))
    for siblings in (20, 200):
        urls = [f"http://h/{branch}/{page}/{i}" for branch, pages in (
            ("bad", NAMES[:8]), ("good", NAMES[8:16]), ("mirror", NAMES[:8]), ("other", NAMES[16:24]), ("partly", NAMES[6:16]))
            for page in pages for i in range(3)]
        urls += [f"http://h/{name}/{name}-home" for name in NAMES[:siblings]]
        rows = judge(spark, urls, rules=rules)
        verdicts = {(r.path.split("/")[1], r.verdict) for r in rows.values()}
        # Of the branch "partly", most pages are those of the good branch.
        assert verdicts == {("bad", "block"), ("mirror", "block"), ("good", "allow"), ("other", "allow"), ("partly", "allow")} | {
            (name, "allow") for name in NAMES[:siblings]}


def plain_purities(urls, rules):
    """The purity of each path, from comparing every branch with all of its siblings."""
    pages = defaultdict(lambda: [0, 0])
    for url in urls:
        path = url.removeprefix("http://h")
        verdict = next((r.verdict for r in rules if path.startswith(r.path)), None)
        shape = re.sub(r"(?<=/)\d+(?=/|$)", "*", path)
        pages[shape][0] += verdict is not None
        pages[shape][1] += verdict == "block"
    purities = {}
    for shape, (labelled, blocked) in pages.items():
        parts = shape.split("/")
        for depth in range(len(parts) - 1, 0, -1):
            if labelled:
                break
            head = parts[:depth]
            tails = defaultdict(set)
            for other in pages:
                o = other.split("/")
                if o[:depth] == head and len(o) > depth and o[depth] and re.search("[^/*]", "/".join(o[depth + 1:])):
                    tails[o[depth]].add(tuple(o[depth + 1:]))
            own = tails.get(parts[depth], set())
            shared = [sum(tail in t for name, t in tails.items() if name != parts[depth]) for tail in own]
            if 2 * sum(n > 0 for n in shared) >= len(own) and sum(shared) >= 3:
                near = [pages["/".join([*head, name, *tail])] for tail in own for name, t in tails.items() if tail in t]
                labelled, blocked = sum(n[0] for n in near), sum(n[1] for n in near)
        purities[shape] = (blocked + 5) / (labelled + 10)
    return purities


def test_purities_equal_a_comparison_of_all_siblings(spark):
    rng = random.Random(3)
    words = ["bad", "fine", "x", "y", "z", "7", "", "home"]
    urls = ["http://h/" + "/".join(rng.choice(words) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    rules = (url_filter.Rule("block", "h", "/bad/"), url_filter.Rule("allow", "h", "/fine/"), url_filter.Rule("block", "h", "/x/bad"))
    expected = plain_purities(urls, rules)
    rows = judge(spark, urls, rules=rules)
    assert len(set(expected.values())) > 5
    for r in rows.values():
        assert abs(r.purity - expected[re.sub(r"(?<=/)\d+(?=/|$)", "*", r.path)]) < 1e-9, r
