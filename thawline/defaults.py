"""Default pipeline settings. Operators and jobs accept overrides as keyword arguments."""

SEED = 42

# Reserved ids in the edit log and the article catalogue.
ANONYMOUS_USER = 0
ARTICLE_NAMESPACE = 0

# Thresholds for including users and docs in the edit matrix.
MIN_USER_EDITS = 20
MIN_DOC_EDITS = 20
MAX_USER_DOCS = 200_000
MIN_DOC_WORDS = 100
DOC_PERCENTILE = 0.9

# Document frequency bounds: keep terms in more than MIN_TERM_DOCS docs and in less than MAX_TERM_SHARE of all docs.
MIN_TERM_DOCS = 50
MAX_TERM_SHARE = 0.1

# Truncated SVD.
SVD_RANK = 20
MAX_SVD_RANK = 1_000

# Questionnaire: docs shown on each side of a question, answer scale and recommendation list length.
POLE_WIDTH = 20
ANSWER_LEVELS = 7
MAX_RATING = 3
LIST_LENGTH = 20

# Offline evaluation.
TEST_FRACTION = 0.1
HOLDOUT_SIZE = 20
CUTOFFS = (20, 50, 100, 200, 300)
COLLABORATIVE_RANK = 50
RESAMPLES = 1_000
