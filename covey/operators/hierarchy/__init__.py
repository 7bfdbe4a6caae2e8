"""Exact agglomerative clustering with Ward, complete, average and single linkage.

Starting from singleton clusters, repeatedly merge the pair with the lowest linkage distance (*height*).
A cluster's id is its minimum point id, and ties are broken by the lowest pair of ids.

* ``linkages`` defines the merge heights.
* ``tree`` builds the merge table iteratively, using ``panels`` (merges that can be verified within one tile)
  and ``mutual`` (cross-tile merges). ``searches`` finds merge candidates within a panel, and ``members``
  computes complete and average linkage heights from the member points.
* ``spanning`` implements single linkage as a minimum spanning tree.
* ``cuts`` converts a merge table into cluster labels.
* ``clustering`` provides the high-level operators that combine these steps.
* ``micro`` approximates all linkages on a compressed summary, for the largest tables.
"""

from covey.operators.hierarchy.linkages import AVERAGE, COMPLETE, LINKAGES, SINGLE, WARD

__all__ = [
    "AVERAGE",
    "COMPLETE",
    "LINKAGES",
    "SINGLE",
    "WARD",
]
