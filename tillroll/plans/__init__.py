"""Jobs over a data folder: one function of (spark, folder) per report or step."""
