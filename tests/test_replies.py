import os
import uuid

from civicprep.operators.replies import replies


def test_only_new_and_failed_prompts_are_sent_again(spark, out_dir):
    log = f"{out_dir}/log"
    os.makedirs(log)

    def model(prompts):  # made up: fails for a prompt until a file appears
        if "bad" in prompts and not os.path.exists(f"{out_dir}/mended"):
            raise OSError("no answer")
        for p in prompts:  # the model runs in worker processes
            with open(f"{log}/{uuid.uuid4().hex}", "w") as f:
                f.write(p)
        return [p.upper() for p in prompts]

    def ask(*prompts):
        rows = replies(spark.createDataFrame([(p,) for p in prompts], "prompt string"), model, f"{out_dir}/replies").collect()
        sent = sorted(open(f"{log}/{name}").read() for name in os.listdir(log))
        return {r.prompt: (r.reply, r.error) for r in rows}, sent

    assert ask("a", "b", "a", "bad", None) == ({"a": ("A", None), "b": ("B", None), "bad": (None, "OSError: no answer")}, ["a", "b"])
    open(f"{out_dir}/mended", "w").close()
    assert ask("b", "bad", "c") == ({"b": ("B", None), "bad": ("BAD", None), "c": ("C", None)}, ["a", "b", "bad", "c"])
    assert ask("a") == ({"a": ("A", None)}, ["a", "b", "bad", "c"])
