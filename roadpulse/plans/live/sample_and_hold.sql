SELECT * FROM {{held_samples}}
