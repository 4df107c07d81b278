"""Models trained on the feature table.

Prices come from one distributed tree model over all assets, saved with a
scaler for each asset.  Trading policies are aggregated in Spark and solved per
asset, in groups of at most a few thousand rows.
"""
