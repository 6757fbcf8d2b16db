"""Random forests in which every tree draws its bootstrap sample from the full distributed dataset.

MLlib's random forest does not expose its samples, so it has no out-of-bag score. It also has no minimum
row count for splitting a node, and must be refit for every hyperparameter candidate. This implementation
follows the same published design (Panda et al., "PLANET", 2009) without those limitations:

- `binning` computes bin edges for each training split and bins the rows once per split.
- `splitting` contains the numerical routines that tasks run on their partitions.
- `crowns` splits large nodes using histograms aggregated across all partitions.
- `branches` shuffles the rows of each small node to a task that grows its subtree.
- `growing` orchestrates both phases, with one pass per tree level shared by all forests.
- `trees`, `storage` and `voting` define the tree layout, store trees as a table, and score rows.
- `learner` defines the hyperparameters and reuses trees across search candidates.
"""

from sievefold.models.forest.learner import ForestModel, RandomForest

__all__ = ["ForestModel", "RandomForest"]
