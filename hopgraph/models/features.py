"""Graph features shared by the models."""

DEGREE_FEATURES = {
    "log_followers": "log1p({0}n_followers)",
    "log_followed": "log1p({0}n_followed)",
    "log_mutual": "log1p({0}n_mutual)",
    "follows_back": "{0}n_mutual / ({0}n_followers + 1)",
    "is_followed_back": "{0}n_mutual / ({0}n_followed + 1)",
}


def degree_features_sql(prefix: str = "") -> list[str]:
    """Return SQL for ``DEGREE_FEATURES``, applying ``prefix`` to both input and output columns."""
    return [
        f"{sql.format(prefix)} AS {prefix}{name}"
        for name, sql in DEGREE_FEATURES.items()
    ]
