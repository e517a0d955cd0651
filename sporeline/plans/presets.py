"""Column lists and thresholds of the specimen domain, in one place.

Operators take column names as parameters; these presets reproduce the
project's preparation recipes.
"""

MEASUREMENTS = ["cap_diameter", "stem_height", "stem_width"]
FLAGS = ["does_bruise_or_bleed", "has_ring"]

# Text columns whose missing values are filled by sampling observed values.
SAMPLE_IMPUTED = ["cap_surface", "gill_attachment", "ring_type"]

# Text columns whose rare values collapse to 'Other'.
RARE_COLLAPSED = ["habitat", "stem_color", "gill_color", "cap_color", "cap_shape", "cap_surface", "ring_type"]

# Text columns expanded into indicators by the main recipe, in output order.
ONE_HOT = ["cap_shape", "cap_surface", "cap_color", "gill_attachment", "gill_color", "stem_color",
           "ring_type", "habitat", "season"]

# Text columns expanded into indicators by the start-up baseline recipe.
BASELINE_ONE_HOT = ["cap_shape", "cap_color", "habitat", "does_bruise_or_bleed", "has_ring"]

# The 13 features a scoring request carries.
REQUEST_TEXT = ["cap_shape", "cap_color", "cap_surface", "gill_color", "gill_attachment", "stem_color",
                "ring_type", "habitat"]
REQUEST_FEATURES = REQUEST_TEXT + MEASUREMENTS + FLAGS

RARE_THRESHOLD = 1000
Z_THRESHOLD = 2.5
SEED = 42

# Quality-gate defaults of the exploratory run.
MIN_ROWS, MIN_COLS, MAX_ROWS = 101, 6, 100_000

# Class names by class code: 1 is the positive (poisonous) class.
CLASS_NAMES = ["Edible", "Poisonous"]

# Boosted trees of the main training run.
GBT_SETTINGS = dict(maxIter=300, maxDepth=6, stepSize=0.1, subsamplingRate=0.9,
                    featureSubsetStrategy="0.9", seed=SEED)
# Boosted trees of the exploratory notebook run.
GBT_NOTEBOOK_SETTINGS = dict(maxIter=100, maxDepth=6, stepSize=0.1, subsamplingRate=0.8,
                             featureSubsetStrategy="0.8", seed=SEED)
FOREST_SETTINGS = dict(numTrees=100, maxDepth=10, minInstancesPerNode=2, featureSubsetStrategy="sqrt", seed=SEED)
TREE_SETTINGS = dict(maxDepth=12, seed=SEED)
