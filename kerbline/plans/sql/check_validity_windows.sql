FROM archived_history WHERE valid_to <= valid_from
