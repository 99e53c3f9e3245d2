"""The published profile: the three sources joined, with metrics, type counts and BMI ranks."""
