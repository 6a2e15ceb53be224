-- uses: multiplier_grids
SELECT medium_percent, high_percent, macro_f1, is_best FROM multiplier_grids WHERE part = 'all'
