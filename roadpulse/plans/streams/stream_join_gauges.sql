SELECT * FROM {{instants}} WHERE n_metrics > 0
