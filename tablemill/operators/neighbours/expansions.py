"""Typicality bounds for groups of nearby points, computed in a single pass over all points.

A group's radius bounds the squared distance from any of its members to another point. The similarity
``1 / (1 + sqrt(s))`` has a negative third derivative, so over that interval a tangent parabola is an upper bound if it
also intersects the similarity at the near endpoint, and a lower bound if it does so at the far endpoint.

Summing the parabolas over all points gives two polynomials in a member's offset from the group's anchor. The gap
between them shrinks cubically with the radius, and the cost of computing them is independent of the group size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_PAIRS_PER_CHUNK = 1 << 13
_PRODUCTS_PER_CHUNK = 1 << 17
# Within these limits, no significant curvature term overflows or underflows.
_MIN_SPREAD, _MAX_RADIUS = 1e-30, 1e30
# Distances are computed from matrix products of centred coordinates. This is accurate enough unless a group's spread is
# too small relative to its distance from the centre. The rounding margin far exceeds the remaining error.
_MIN_SPREAD_TO_DISTANCE_RATIO = 1e-3
_ROUNDING_MARGIN = 1e-7


class AnchoredGroups(NamedTuple):
    """Groups of one class, each within ``radius`` of its anchor. Anchors are row vectors relative to ``centre``.

    The parabolas are tangent where a member's offset from its anchor has length ``spread``.
    """

    centre: np.ndarray
    anchors: np.ndarray
    radius: np.ndarray
    spread: np.ndarray

    @classmethod
    def around(
        cls, anchors: np.ndarray, max_sq_offset: np.ndarray, mean_sq_offset: np.ndarray
    ) -> AnchoredGroups:
        """Build groups from their anchors and the maximum and mean squared offsets of their members."""
        with np.errstate(all="ignore"):
            centre = np.median(anchors, axis=0)
            padding = _MIN_SPREAD + _MIN_SPREAD_TO_DISTANCE_RATIO * np.linalg.norm(
                anchors - centre, axis=1
            )
            return cls(
                centre,
                anchors - centre,
                np.sqrt(max_sq_offset) + padding,
                np.sqrt(mean_sq_offset) + padding,
            )

    def expand(self, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the contribution of ``points`` (one per row) to each group's polynomial coefficients.

        In order, these are the parabolas' value, their slope times ``(1, point)``, and the lower and upper parabolas'
        curvatures times the pairwise products of those terms.
        """
        sums = np.zeros((len(self.anchors), expansion_size(len(self.centre))))
        value, slopes, lower, upper = _split_expansion_sums(sums, len(self.centre) + 1)
        row_idx, col_idx = np.triu_indices(len(self.centre) + 1)
        chunk_size = max(
            1,
            min(
                _PAIRS_PER_CHUNK // len(self.anchors),
                _PRODUCTS_PER_CHUNK // len(row_idx),
            ),
        )
        with np.errstate(all="ignore"):
            radius = self.radius[:, None]
            sq_spread = np.square(self.spread)[:, None]
            anchor_coeffs = np.column_stack(
                [np.square(self.anchors).sum(axis=1), -2 * self.anchors]
            )
            all_terms = np.vstack([np.ones(len(points)), (points - self.centre).T])
            sq_norms = np.square(all_terms[1:]).sum(axis=0)
            # Drop points whose distance overflows, since their similarity is 0.
            all_terms, weights, sq_norms = (
                values[..., np.isfinite(sq_norms)]
                for values in (all_terms, weights, sq_norms)
            )
            for start in range(0, len(sq_norms), chunk_size):
                chunk = slice(start, start + chunk_size)
                terms = all_terms[:, chunk]
                weighted = terms * weights[chunk]
                products = (weighted[row_idx] * terms[col_idx]).T
                sq_dist = np.abs(anchor_coeffs @ terms + sq_norms[chunk])
                distance, tangent_dist = np.sqrt(sq_dist), np.sqrt(sq_dist + sq_spread)
                similarity = 1 / (1 + tangent_dist)
                decay_rate = np.square(similarity) / tangent_dist
                value += similarity @ weighted[:1].T
                slopes -= decay_rate @ weighted.T / 2
                for total, endpoint in (
                    (lower, distance + radius),
                    (upper, np.maximum(distance - radius, 0)),
                ):
                    dist_sum, inv_similarity = tangent_dist + endpoint, 1 + endpoint
                    total += (
                        (
                            decay_rate
                            * (inv_similarity + 2 * tangent_dist)
                            / (inv_similarity * np.square(dist_sum))
                        )
                        @ products
                        / 2
                    )
        return sums

    def sums_between(
        self, group_idx: int, expansion: np.ndarray, members: np.ndarray
    ) -> np.ndarray:
        """Return lower and upper bounds on the total similarity of each member (row) to the expanded points."""
        anchor, (row_idx, col_idx) = self.anchors[group_idx], np.triu_indices(
            len(self.centre) + 1
        )
        value, slopes, *curvatures = _split_expansion_sums(
            expansion, len(self.centre) + 1
        )
        offsets = members - self.centre - anchor
        # The dot product of a delta with (1, point) is the squared distance's deviation from the tangent point.
        constant = (offsets * (offsets + 2 * anchor)).sum(axis=1) - np.square(
            self.spread[group_idx]
        )
        deltas = np.column_stack([constant, -2 * offsets])
        quadratic_forms = np.zeros((2, deltas.shape[1], deltas.shape[1]))
        quadratic_forms[:, row_idx, col_idx] = quadratic_forms[:, col_idx, row_idx] = (
            curvatures
        )
        sums = value + deltas @ slopes + (deltas @ quadratic_forms * deltas).sum(axis=2)
        error_scale = value + np.square(
            np.abs(deltas) @ np.sqrt(quadratic_forms[1].diagonal())
        )
        return sums + np.outer([-_ROUNDING_MARGIN, _ROUNDING_MARGIN], error_scale)

    def bracket(
        self,
        group_idx: int,
        expansions: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
    ) -> np.ndarray:
        """Return lower and upper typicality bounds for each member, falling back to 0 and infinity if unknown.

        ``expansions`` and ``sizes`` each hold one entry for the group's class and one for all other classes combined.
        """
        with np.errstate(all="ignore"):
            same, other = (
                self.sums_between(group_idx, expansion, members)
                for expansion in expansions
            )
            # Exclude the member's self-similarity, exactly 1, from the same-class sum.
            within = (same - 1).clip(0) / (sizes[0] - 1)
            between = other.clip(0) / sizes[1]
            bounds = within / between[::-1]
        is_valid = np.isfinite([*bounds, *same, *other]).all(axis=0) & (
            self.radius[group_idx] < _MAX_RADIUS
        )
        return np.where(is_valid, bounds, [[0], [np.inf]])


def expansion_size(width: int) -> int:
    """Return the number of coefficients that :meth:`AnchoredGroups.expand` produces per group."""
    return (width + 2) ** 2


def _split_expansion_sums(sums: np.ndarray, n_terms: int) -> list[np.ndarray]:
    return np.split(
        sums, np.cumsum([1, n_terms, n_terms * (n_terms + 1) // 2]), axis=-1
    )
