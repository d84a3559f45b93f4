"""Plain Python versions of the text operators, slow and obvious, for comparison."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

WHITE = " \t\n\v\f\r"


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def deduplicated_lines(docs):
    """doc_id, n_lines, n_dropped, kept_sha256 of (doc_id, text) rows."""
    holders = defaultdict(set)
    key = lambda line: ascii_lower(line).strip(WHITE)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])]
        out.append((doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    return out


def contaminated(docs, items, width=13):
    """doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    words = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    windows = defaultdict(set)
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - width + 1) if found else 0):
            windows[tuple(found[i : i + width])].add(item)
    out = []
    for doc_id, text in docs:
        found, hit, seen = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(found) - n + 1):
                if (w := tuple(found[i : i + n])) in windows:
                    hit |= set(range(i, i + n))
                    seen |= windows[w]
        out.append((doc_id, len(found), len(hit), len(seen), sha256(",".join(sorted(map(str, seen)))),
                    len(hit) > 0 and 20 * len(hit) >= len(found)))
    return out


def shingles(text, width=5):
    words = re.findall("[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(docs):
    """doc_id, n_shingles, component_id by comparing every two documents."""
    sets = [(doc_id, shingles(text)) for doc_id, text in docs]
    root = {doc_id: doc_id for doc_id, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 4 * min(len(x), len(y)) >= 3 * max(len(x), len(y)) and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return [(doc_id, len(s), find(doc_id)) for doc_id, s in sets]


def manifest(docs):
    """doc_id, leaf, subroot, root, proof_sha256, folded_root, verified of (doc_id, source, lang, n_chars, text) rows."""
    def leaf(*values):
        texts = [None if v is None else str(v) for v in values]
        return sha256("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))

    def grow(nodes):
        """The root, and for every node the siblings (left, right) on its way up."""
        paths, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for path, i in zip(paths, at):
                j = i ^ 1
                beside = nodes[j] if j < len(nodes) else ""
                path.append((beside, "") if j < i else ("", beside))
            nodes = [sha256("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
            at = [i // 2 for i in at]
        return nodes[0], paths

    trees = defaultdict(list)
    for row in docs:
        trees[row[2]].append((row[0] is not None, row[0], leaf(*row), row))
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    grown = {name: grow([x[2] for x in trees[name]]) for name in names if not trees[name].sort(key=lambda x: x[:3] if x[0] else (False, 0, x[2]))}
    root, upper = grow([grown[name][0] for name in names])
    out = []
    for name, above in zip(names, upper):
        for (_, doc_id, own, row), path in zip(trees[name], grown[name][1]):
            node = own
            if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0 and row[3] is not None:
                node = leaf(*row[:3], row[3] + 1, row[4])
            for left, right in path + above:
                node = sha256(left + node + right)
            out.append((doc_id, own, grown[name][0], root, sha256("".join(a + b for a, b in path + above)), node, node == root))
    return out


def divergences(docs, top=200):
    """lang, source, part, item, value, rank of (lang, source, text) rows."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        found = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text or ""))
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    out = []
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= 3]
        by = {source: c for (of, source), c in counts.items() if of == lang}

        def share(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        shares, whole = {s: share(c) for s, c in by.items()}, share(sum(by.values(), Counter()))
        far = lambda p, q: (p - q) ** 2 // q
        for source, own in shares.items():
            pair = [(-sum(far(own[t], q[t]) for t in kept), other) for other, q in shares.items() if other != source]
            term = [(-far(own[t], whole[t]), t) for t in kept if by[source][t] and own[t] > whole[t]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term, key=lambda x: (x[0], x[1].encode()))[:top])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return out
