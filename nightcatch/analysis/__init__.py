"""Study analyses: biting rates, exposure, insecticide resistance, and catch-size baselines."""
