-- The outlying station days, followed by their month.
SELECT *, month(formatted_date)::INTEGER AS month FROM seasonal_outliers
