SELECT * EXCLUDE (test, label) FROM rank_agreement WHERE test = 'scenario' AND label = 'pca' AND top_n IN (5, 10)
