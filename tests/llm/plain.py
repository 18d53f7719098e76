"""Plain Python versions of what the text jobs return, for comparison on small rows."""

import hashlib
import heapq
import math
import re
import string
from collections import Counter, defaultdict

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BLANKS = " \t\n\x0b\x0c\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated_lines(rows, min_chars=40, min_documents=5):
    """``{doc_id: (n_lines, n_dropped, digest)}`` for rows of (doc_id, text)."""
    holders = defaultdict(set)
    lines = {d: [(x, x.strip(BLANKS).translate(LOWER)) for x in (t or "").split("\n")] for d, t in rows}
    for d, own in lines.items():
        for _, key in own:
            if len(key) >= min_chars:
                holders[key].add(d)
    out = {}
    for d, own in lines.items():
        kept = [x for x, key in own if len(holders.get(key, ())) < min_documents or max(holders[key]) == d]
        out[d] = (len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def quality(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    w = words(text)
    windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    hit = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(hit), len(w) < 50 or 100 * len(hit) > 50 * len(w))


def shingles(text, width=5):
    w = words((text or "").translate(LOWER))
    return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set()


def near_duplicates(rows, percent=75):
    """``{doc_id: (n_shingles, component_id)}`` by comparing all pairs."""
    sets = {d: shingles(t) for d, t in rows}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: (len(sets[d]), find(d)) for d in ids}


def word_scores(training, rows):
    """``{doc_id: (n_tokens, n_known, base_score, score)}`` of an interpolated modified Kneser-Ney model of word triples."""
    def tokens(text):
        return [*words((text or "").translate(LOWER)), None]

    singles, triples = Counter(), Counter()
    for text in training:
        own = tokens(text)
        singles.update(own)
        triples.update(zip([None, None, *own], [None, *own], own))
    pairs = Counter(triple[1:] for triple in triples)
    endings = Counter(word for _, word in pairs)
    total, size = sum(singles.values()), len(singles)

    def discount(counts):
        sizes = [max(sum(c == k for c in counts.values()), 1) for k in (1, 2, 3, 4)]
        share = sizes[0] / (sizes[0] + 2 * sizes[1])
        off = [k - (k + 1) * share * sizes[k] / sizes[k - 1] for k in (1, 2, 3)]
        return lambda c: c and min(max(off[min(c, 3) - 1], 0.1), min(c, 3) - 0.1)

    ending_off = discount(endings)
    spread = sum(ending_off(c) for c in endings.values()) / len(pairs)

    def single(word):
        return (endings[word] - ending_off(endings[word])) / len(pairs) + spread / (size + 1)

    def interpolated(counts, shorter):
        off, followed, freed = discount(counts), Counter(), Counter()
        for sequence, c in counts.items():
            followed[sequence[:-1]] += c
            freed[sequence[:-1]] += off(c)

        def probability(*sequence):
            past, low = sequence[:-1], shorter(*sequence[1:])
            return (counts[sequence] - off(counts[sequence]) + freed[past] * low) / followed[past] if followed[past] else low
        return probability

    probability = interpolated(triples, interpolated(pairs, single))

    out = {}
    for d, text in rows:
        own = tokens(text)
        base = sum(math.log10((singles[w] + 0.1) / (total + 0.1 * (size + 1))) for w in own)
        out[d] = (len(own), sum(w in singles for w in own), base, sum(map(math.log10, map(probability, [None, None, *own], [None, *own], own))))
    return out


def language_scores(labelled, text, buckets, smoothing=0.1):
    """``{lang: probability}`` of a naive Bayes model over single letters and runs of three characters."""
    def runs(text):
        low = "".join(c.lower() if c.isalpha() else " " for c in text)
        return [low[k:k + n] for n in (1, 3) for k in range(len(low) - n + 1) if low[k:k + n].strip()]

    counts = defaultdict(Counter)
    for lang, own in labelled:
        counts[lang].update(runs(own))
    logs = {lang: sum(math.log((own[r] + smoothing) / (sum(own.values()) + smoothing * buckets)) for r in runs(text))
            for lang, own in counts.items()}
    return {lang: 1 / sum(math.exp(other - x) for other in logs.values()) for lang, x in logs.items()}


def spellings(texts, ratio=10):
    """``{word: (form, root, n, n_near, form_n)}`` by trying every edit of one letter."""
    letters = "[A-Za-zÀ-ÿ]"
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall(letters + "+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    alphabet = {c for w in counts for c in w}

    def near(word):
        cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in alphabet} | {a + c + b[1:] for a, b in cut if b for c in alphabet}
        return (edits - {word}) & counts.keys()

    best = {w: min(near(w), key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near(w)), counts.get(form[w])) for w, n in counts.items()}


def repaired(rows):
    """gaps, blank, duplicate, truncated, illegal, cost, audit and digest of one conversation's (turn, role, text) rows.

    All edits are tried by shortest path, from the smallest cost and audit on.
    """
    rows = sorted(((t, r or " ", x or (" " if x is None else "")) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(BLANKS)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    said = [(role + "?")[0] if role[:1] in "sua" else "?" for _, role, _ in rows]
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, speakers, out = heapq.heappop(heap)
        legal = re.fullmatch("(s?(ua)*u?)?", speakers)
        if not legal or (at, speakers[-1:]) in done:
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", speakers):
            break
        done.add((at, speakers[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, speakers + role[0], (*out, role + ":")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, speakers, out))
            if faults[at] in ("", "truncated"):
                extra = bool(faults[at])
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, speakers + role[0], (*out, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, speakers + new[0], (*out, f"{new}:{text}")))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(said, said[1:])), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def benchmark_hits(text, items, window=13):
    """n_words, n_hit and the sorted ids of the items found, by comparing every window with every place."""
    def split(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (x or "").translate(LOWER))

    own, hit, found = split(text), set(), set()
    for name, item in items:
        seq = split(item)
        size = min(window, len(seq))
        windows = {tuple(seq[i:i + size]) for i in range(len(seq) - size + 1)} if seq else set()
        for at in range(len(own) - size + 1) if seq else ():
            if tuple(own[at:at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(str(name))
    return len(own), len(hit), sorted(found)
