import numpy as np

from tests.support import run_sql

MEASURES = """
    shots_attempted passes_attempted dribbles_attempted crosses tackles interceptions clearances aeriel_duels_won
""".split()


def compute_player_profiles(folder):
    """Return the IDs, minutes played and z-scored per-90 rates of players with at least 450 minutes, ordered by ID."""
    per_90_exprs = ", ".join(
        f"90 * coalesce(sum({name}), 0) / sum(minutes) AS {name}" for name in MEASURES
    )
    table = run_sql(
        folder,
        f"""SELECT member_id, sum(minutes)::BIGINT AS played, {per_90_exprs} FROM player_stat JOIN player USING (member_id)
        WHERE minutes > 0 GROUP BY member_id HAVING played >= 450 ORDER BY member_id""",
    )
    features = np.column_stack([table[name] for name in MEASURES])
    return (
        table["member_id"].to_pylist(),
        table["played"].to_pylist(),
        (features - features.mean(0)) / features.std(0),
    )
