"""Plain single-process versions of operators, to compare results with."""

import hashlib
import re
from collections import Counter, defaultdict


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Trie rows of whole conversations, by listing every prefix."""
    members = defaultdict(list)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    saved = {node: (len(ids) - 1) * len(node[-1][1].encode()) if node else 0 for node, ids in members.items()}
    children = Counter(node[:-1] for node in members if node)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node))))
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node],
            sum(not children[other] for other in below), sum(saved[other] for other in below), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def one_edit(word: str) -> set[str]:
    """Patterns that two words share if and only if one letter can be inserted, deleted or replaced between them."""
    return {word[:k] + "*" + word[k + 1 :] for k in range(len(word))} | {word[:k] + "*" + word[k:] for k in range(len(word) + 1)}


def plain_spellings(texts: list[str | None], shortest: int = 6, fewest: int = 5, ratio: int = 5) -> set[tuple]:
    """Spelling variants of whole texts, by comparing all words that share a pattern with one letter open."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(run.translate(lower) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in counts.items() if len(word) >= shortest and n >= fewest}
    alike, near = defaultdict(set), defaultdict(set)
    for word in words:
        for pattern in one_edit(word):
            alike[pattern].add(word)
    for group in alike.values():
        for a in group:
            near[a] |= {b for b in group if b != a and abs(len(a) - len(b)) <= 1}
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda other: (-words[other], other), default=None)
        form[word] = best if best is not None and words[best] >= ratio * n else None
    rows = set()
    for word, n in words.items():
        root = word
        while form[root] is not None:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return rows
