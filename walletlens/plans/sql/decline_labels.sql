SELECT customer_id, label FROM decline_labels
