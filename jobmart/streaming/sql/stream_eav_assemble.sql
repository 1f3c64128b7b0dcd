SELECT * FROM eav_pivot_wide
