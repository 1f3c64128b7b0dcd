"""Reference company matching that compares every pair of names with difflib."""

from collections import Counter
from difflib import SequenceMatcher
from functools import cache
from itertools import combinations

_count_letters = cache(Counter)


def similarity(left, right):
    return SequenceMatcher(None, left, right, autojunk=False).ratio()


def score_if_similar(left, right, threshold):
    """Return the similarity, or 0 if below the threshold. Skip alignment when the names share too few characters."""
    if (
        2
        * (_count_letters(left) & _count_letters(right)).total()
        / (len(left) + len(right))
        < threshold
    ):
        return 0
    score = similarity(left, right)
    return score if score >= threshold else 0


def find_similar_pairs(names_by_id, threshold):
    """Return (id_a, id_b, score) for each pair that meets the threshold, highest score first."""
    companies = sorted(
        (company_id, name) for company_id, name in names_by_id.items() if name
    )
    scored_pairs = (
        (a, b, score_if_similar(name_a, name_b, threshold))
        for (a, name_a), (b, name_b) in combinations(companies, 2)
    )
    return sorted(
        (pair for pair in scored_pairs if pair[2]), key=lambda pair: (-pair[2], pair)
    )


def components(edges):
    """Return the connected components of the graph as sets of nodes."""
    component_by_node = {}
    for a, b, *_ in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


class EntityResolution:
    """Matched pairs, duplicate clusters and surviving records for a lake's company dimension."""

    def __init__(self, lake, min_threshold=0.8):
        match_keys = lake.expected("company_match_keys")
        self.names = {company_id: name for company_id, name, _ in match_keys}
        self.unknowns = {
            company_id: unknown_count for company_id, _, unknown_count in match_keys
        }
        self.companies = {
            row[0]: row for row in lake.expected("company_dimension_clean")
        }
        self._pairs = find_similar_pairs(self.names, min_threshold)
        self.cluster_of = {
            company_id: cluster
            for cluster in components(self.pairs(0.85))
            for company_id in cluster
        }

    def pairs(self, threshold):
        return [pair for pair in self._pairs if pair[2] >= threshold]

    def kept(self, company_id):
        if company_id not in self.cluster_of:
            return company_id
        return min(
            self.cluster_of[company_id],
            key=lambda member_id: (self.unknowns[member_id], member_id),
        )

    def survivors(self):
        return [
            row
            for company_id, row in self.companies.items()
            if self.kept(company_id) == company_id
        ]
