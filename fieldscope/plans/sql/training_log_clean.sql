SELECT run_id, epoch, train_box_loss, train_cls_loss, train_dfl_loss, precision, recall, map50, map50_95,
       val_box_loss, val_cls_loss, val_dfl_loss, lr, logged_at
FROM training_epochs
QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
