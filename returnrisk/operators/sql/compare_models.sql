WITH {{_records}}
SELECT model, rows, accuracy, precision, recall, f1, roc_auc FROM mm ORDER BY o
