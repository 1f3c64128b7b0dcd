SELECT unnest(range(DATE '2010-01-01', DATE '2099-12-31', INTERVAL 1 DAY))::DATE AS date_jour
