"""The train/holdout split shared by the forecast models."""

# Models are trained on earlier seasons and return predictions from this season onwards.
FIRST_HELD_OUT_SEASON = 2016
